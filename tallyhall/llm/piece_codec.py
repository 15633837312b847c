"""Encoding and decoding with merge-type SentencePiece vocabularies.

The encoder keeps an agenda of adjacent symbol pairs, ordered by the score of
the piece that a pair would form and then from left to right, and merges the
best pair until no pair forms a piece.  No piece of such a vocabulary holds a
word-start mark after another character, so words are independent: a worker
encodes each distinct word once and remembers it.

Every newly encoded word is checked against the sentencepiece library, in the
Arrow batch that brought it; the library's ids stand where the two differ.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhall.llm.text_batches import map_texts

MARK = "▁"  # stands for a space in pieces
SPACED = re.compile(f"{MARK}({MARK}*[^{MARK}]+|{MARK}*)")  # words when spaces repeat
REMEMBERED_CHARACTERS = 4_000_000  # in all words of a worker; the memory is emptied when full


class PieceCodec:
    """Encoder and decoder for one model file."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.library = lib = sentencepiece.SentencePieceProcessor(model_file=model_file)
        plain = [i for i in range(lib.get_piece_size())
                 if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))]
        self.ids = {lib.id_to_piece(i): i for i in plain}
        if any(MARK in piece.lstrip(MARK) for piece in self.ids) or lib.normalize("a") != MARK + "a":
            raise ValueError("words of this vocabulary are not independent")
        # best score first; equal scores share a rank, and then the left pair wins
        ranks = {s: r for r, s in enumerate(sorted({lib.get_score(i) for i in plain}, reverse=True))}
        self.rank = {piece: ranks[lib.get_score(i)] for piece, i in self.ids.items()}
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end_id = lib.eos_id()
        self.held = 0  # characters of the words known
        self.known: dict[str, tuple[str, tuple[int, ...]]] = {}

    def merge(self, word: str) -> tuple[int, ...]:
        """Ids of one word, given with its mark."""
        rank, symbols, n = self.rank.get, list(word), len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(r, i) for i in range(n - 1) if (r := rank(symbols[i] + symbols[i + 1])) is not None]
        heapify(agenda)
        while agenda:
            r, i = heappop(agenda)
            j = after[i]
            if not symbols[i] or j >= n or rank(merged := symbols[i] + symbols[j]) != r:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = merged, ""
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (r := rank(merged + symbols[k])) is not None:
                    heappush(agenda, (r, i))
            h = before[i]
            if h >= 0 and (r := rank(symbols[h] + merged)) is not None:
                heappush(agenda, (r, h))
        found: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in self.ids:
                found.append(self.ids[symbol])
            else:
                found.extend(self.byte_ids[b] for b in symbol.encode())
        return tuple(found)

    def learn(self, words: set[str]) -> None:
        """Encode the words not known yet and check them against the library."""
        new = words - self.known.keys()
        self.held += sum(map(len, new))
        if self.held > REMEMBERED_CHARACTERS:
            self.known.clear()
            new = words
            self.held = sum(map(len, new))
        new = list(new)
        checked = self.library.encode([w.replace(MARK, " ") for w in new], num_threads=1)
        for word, right in zip(new, checked):
            ids = self.merge(MARK + word)
            if word and ids != tuple(right):  # the library has no mark alone to compare with
                ids = tuple(right)
            self.known[word] = " ".join(map(str, ids)), ids

    def split(self, text: str) -> list[str]:
        """Words without their first mark."""
        marked = self.library.normalize(text)
        return SPACED.findall(marked) if MARK * 2 in marked else marked.split(MARK)[1:]

    def encode_and_decode(self, texts: pa.Array) -> dict:
        documents = [self.split(text) for text in texts.to_pylist()]
        self.learn(set(chain.from_iterable(documents)))
        counts, joined, decoded = [], [], []
        for words in documents:
            found = list(map(self.known.__getitem__, words))
            ids = [*chain.from_iterable([ids for _, ids in found]), self.end_id]
            counts.append(len(ids))
            joined.append(" ".join([*(text for text, _ in found), str(self.end_id)]))
            decoded.append(self.library.decode(ids))
        return {"n_tokens": pa.array(counts, pa.int64()), "token_ids": joined, "decoded": decoded}


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def encode_and_decode(docs: DataFrame, model_file: str, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Token ids of each text with an end id, and the text that they decode to.

    Returns the id column, ``n_tokens``, ``token_ids`` (decimal, joined by one
    space) and ``decoded``, a row per row.  A null or empty text has the end id
    only.  ``model_file`` must be readable under that path on every executor.
    """
    return map_texts(docs, id_column, text_column, lambda texts: codec(model_file).encode_and_decode(texts),
                     "n_tokens long, token_ids string, decoded string")
