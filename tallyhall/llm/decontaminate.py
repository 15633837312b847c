"""Benchmark passages in texts, by the rarest shingles of each item.

A stretch of text is a copy of an item when at least ``MIN_PERCENT`` percent of
their shingles of five words are common, each counted as often as it occurs.
Such a stretch lacks few of the item's shingles, so of any choice of one more
than that it holds at least one.  Each item is looked up by such a choice, those
in the fewest items, and no copy is missed.  Where one is found, all stretches
around the common shingles are compared, so words may be changed, added or left out.

Items come in bounded blocks, each searched for in all texts.  Those of too few
words for a shingle are found as phrases.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.hashing import shingles, word_hashes
from tallyhall.llm.text_batches import map_texts

SHINGLE, MIN_PERCENT = 5, 80
SHORTEST_PHRASE = 3  # words; an item of fewer is common speech, and only a text of nothing else is a copy
ITEMS_AT_ONCE = 5_000
FIRST_BITS = np.uint64(44)  # a shingle's upper 20 bits tell most others from those looked up


def least_common(n: int) -> int:
    """How many of an item's ``n`` shingles each copy holds."""
    return -(-MIN_PERCENT * n // 100)


def best_stretch(text: np.ndarray, kinds: np.ndarray, counts: np.ndarray) -> tuple[float, int] | None:
    """Similarity and first shingle of the stretch most like an item, given by its distinct shingles and their counts."""
    n = int(counts.sum())
    needed, longest = least_common(n), 100 * n // MIN_PERCENT
    kind = np.minimum(np.searchsorted(kinds, text), kinds.size - 1)
    places = np.flatnonzero(kinds[kind] == text)
    if places.size < needed:
        return None
    # A shingle that the item has c times is common unless the stretch holds c earlier ones.
    kind = kind[places]
    order = np.argsort(kind, kind="stable")
    earlier = np.arange(order.size) - counts[kind[order]]
    same = (earlier >= 0) & (kind[order[earlier]] == kind[order])
    surplus = np.full(order.size, -1)  # stretches that start up to here hold enough without this one
    surplus[order[same]] = order[earlier[same]]
    best = None
    for i in np.flatnonzero(places[needed - 1:] - places[:places.size - needed + 1] < longest).tolist():
        until = places[i:np.searchsorted(places, places[i] + longest)]
        common = np.cumsum(surplus[i:i + until.size] < i)
        both = n + until - places[i] + 1 - common
        end = int(np.argmax(common / both))
        if 100 * common[end] >= MIN_PERCENT * both[end] and (best is None or common[end] / both[end] > best[0]):
            best = float(common[end] / both[end]), int(places[i])
    return best


class ItemIndex:
    """Benchmark items by the shingles that they are looked up by."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items, self.phrases = [], {}
        for item_id, text in items:
            words = word_hashes(pa.array([text or ""], pa.string()))[0]
            own = shingles(words, SHINGLE)
            if SHORTEST_PHRASE <= words.size < SHINGLE:
                self.phrases.setdefault(words.size, []).append((item_id, own[0]))
            elif own.size:
                self.items.append((item_id, *np.unique(own, return_counts=True)))
        every, holders = np.unique(np.concatenate([np.empty(0, np.uint64), *(kinds for _, kinds, _ in self.items)]),
                                   return_counts=True)
        keys, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for number, (_, kinds, counts) in enumerate(self.items):
            rarest = np.argsort(holders[np.searchsorted(every, kinds)], kind="stable")
            lacking = counts.sum() - least_common(int(counts.sum()))
            keys.append(kinds[rarest[:np.searchsorted(np.cumsum(counts[rarest]), lacking, "right") + 1]])
            owners.append(np.full(keys[-1].size, number))
        keys, owners = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], owners[order]
        self.likely = np.zeros(1 << 20, bool)
        self.likely[keys >> FIRST_BITS] = True

    def phrases_in(self, words: np.ndarray) -> list[tuple[int, tuple[float, int]]]:
        """Short items that stand in a text word by word, each with its first place."""
        found = []
        for n, phrases in self.phrases.items():
            runs = shingles(words, n) if words.size >= n else words[:0]
            for item_id, phrase in phrases:
                if (places := np.flatnonzero(runs == phrase)).size:
                    found.append((item_id, (1.0, int(places[0]))))
        return found

    def search(self, texts: pa.Array) -> dict:
        words, bounds = word_hashes(texts)
        found = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            text = shingles(words[a:b], SHINGLE)
            likely = text[self.likely[text >> FIRST_BITS]]
            first, last = (np.searchsorted(self.keys, likely, side) for side in ("left", "right"))
            numbers = {n for i in np.flatnonzero(last > first) for n in self.owners[first[i]:last[i]].tolist()}
            own = [(self.items[n][0], best_stretch(text, *self.items[n][1:])) for n in sorted(numbers)]
            own += self.phrases_in(words[a:b])
            found.append([{"item_id": item_id, "word": best[1], "similarity": best[0]} for item_id, best in own if best])
        return {"leaks": pa.array(
            found, pa.list_(pa.struct([("item_id", pa.int64()), ("word", pa.int64()), ("similarity", pa.float64())])))}


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, item_id, word, similarity) for each benchmark item that a text holds.

    ``word`` is where the best match starts, words from 0.  Texts without an
    item have no row; null and empty texts and items match nothing.  Repeated rows
    are searched one by one.  An item of three or four words is found where they stand
    together, one of fewer only as a whole text.
    ``benchmark`` has ``item_id`` and ``text``.
    """
    blocks = max(1, -(-benchmark.count() // ITEMS_AT_ONCE))
    found = None
    for block in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text")
        index = ItemIndex(list(map(tuple, items.collect())))
        part = map_texts(docs, id_column, text_column, index.search,
                         "leaks array<struct<item_id:long,word:long,similarity:double>>")
        found = part if found is None else found.union(part)
    return found.select(id_column, F.inline("leaks"))
