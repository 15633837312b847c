"""Token counts for byte-level pair-merging vocabularies.

A text's count is its number of bytes less the number of merges, so no token
identifiers are made.  Merges are found with a heap of adjacent pairs and a
linked list of symbols: the pair of lowest rank is popped and joined until no
pair has a rank.  Merges never cross the borders of the vocabulary's split
pattern, and a single space always starts a new part, so a worker counts each
distinct word once and remembers its count.
"""

from __future__ import annotations

import json
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.text_batches import map_texts

# The split pattern of this family of vocabularies.
PARTS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Space that other white space may pull into a longer part.
WIDE_SPACE = regex.compile(r"\p{White_Space} (?:\p{White_Space}|$)")
REMEMBERED_CHARACTERS = 6_000_000  # in all words of a worker; the memory is emptied when full
LONGEST_REMEMBERED = 1_000  # a longer word, such as a text without spaces, hardly comes again


class MergeCounter(dict):
    """Token count by word; a word starts with its space, if it has one."""

    def __init__(self, vocabulary_file: str):
        self.held = 0  # characters of the words remembered
        with open(vocabulary_file, encoding="utf-8") as file:
            vocabulary = json.load(file)
        ids = vocabulary["model"]["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in vocabulary["model"]["merges"])
        # (left id, right id) -> rank and id of the pair
        self.merges = {(ids[a], ids[b]): (r, ids[a + b]) for r, (a, b) in enumerate(pairs)}
        # The vocabulary writes printable bytes as themselves and the others
        # as the characters from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = iter(range(0x100, 0x200))
        self.bytes = [ids[chr(b if b in printable else next(others))] for b in range(256)]
        special = [t["content"] for t in vocabulary.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")

    def part_tokens(self, part: str) -> int:
        merges, symbols = self.merges.get, [self.bytes[b] for b in part.encode()]
        n = left = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(m[0], i) for i in range(n - 1) if (m := merges((symbols[i], symbols[i + 1])))]
        heapify(heap)
        while heap:
            r, i = heappop(heap)
            j = after[i]
            if symbols[i] < 0 or j >= n or (m := merges((symbols[i], symbols[j]))) is None or m[0] != r:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = m[1], -1
            left -= 1
            k, h = after[j], before[i]
            after[i] = k
            if k < n:
                before[k] = i
                if m := merges((symbols[i], symbols[k])):
                    heappush(heap, (m[0], i))
            if h >= 0 and (m := merges((symbols[h], symbols[i]))):
                heappush(heap, (m[0], h))
        return left

    def __missing__(self, word: str) -> int:
        count = sum(map(self.part_tokens, PARTS.findall(word)))
        if len(word) <= LONGEST_REMEMBERED:
            self.held += len(word)
            if self.held > REMEMBERED_CHARACTERS:
                self.clear()
                self.held = len(word)
            self[word] = count
        return count

    def plain_tokens(self, text: str) -> int:
        if WIDE_SPACE.search(text):
            return sum(map(self.__getitem__, PARTS.findall(text)))
        first, *words = text.split(" ")
        return self[first] + sum(map(self.__getitem__, [" " + w for w in words]))

    def tokens(self, text: str) -> int:
        """A special string inside a text is one token."""
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self.plain_tokens, parts))


@lru_cache(maxsize=2)
def counter(vocabulary_file: str) -> MergeCounter:
    return MergeCounter(vocabulary_file)


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 1024, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Bytes and tokens of each text, and whether it has over ``limit`` tokens.

    Returns the id column, ``n_bytes``, ``n_tokens`` and ``over_limit``, a row
    per row.  A null or empty text has no bytes and no tokens.
    ``vocabulary_file`` must be readable under that path on every executor.
    """
    def count(texts: pa.Array) -> dict:
        own = counter(vocabulary_file)
        return {"n_bytes": pc.binary_length(texts).cast(pa.int64()),
                "n_tokens": pa.array(map(own.tokens, texts.to_pylist()), pa.int64())}

    return (map_texts(docs, id_column, text_column, count, "n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
