"""Repeated byte strings against a table of all windows."""

import hashlib
import os
import random
from collections import Counter

from tallyhall.llm import jobs, repeats


def brute(docs, least):
    texts = [(text or "").encode() for _, text in docs]
    seen = Counter(t[i:i + least] for t in texts for i in range(len(t) - least + 1))
    rows = []
    for (doc_id, _), t in zip(docs, texts):
        gone = bytearray(len(t))
        for i in range(len(t) - least + 1):
            if seen[t[i:i + least]] > 1:
                gone[i:i + least] = b"\1" * least
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        rows.append((doc_id, len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(rows, key=str)


def test_whole_table(spark, small_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()]
    assert sorted(map(tuple, jobs.remove_repeats_job(spark, small_dir).collect()), key=str) == brute(docs, 400)


def test_passages_periods_and_copies(spark):
    pick = random.Random(8)
    noise = lambda n: "".join(pick.choices("abcdefgh é\n", k=n))
    passage, other = noise(170), noise(110)
    docs = [(i, noise(pick.randrange(90)) + passage + noise(pick.randrange(90))) for i in range(8)]
    docs += [(20 + i, noise(50) + passage[:130] + other[i:] + noise(20)) for i in range(4)]
    docs += [(40, "ab" * 200), (41, "x" * 99), (42, "x" * 100), (43, "x" * 101), (44, noise(700) + "x" * 99)]
    docs += [(50, None), (51, ""), (52, noise(300)), (52, "é" * 50 + noise(60)), (None, noise(150))]
    docs += [(60, "same " * 30), (61, "same " * 30), (61, "same " * 30)]
    table = spark.createDataFrame([(*d, b"x") for d in docs], "doc_id long, text string, kept binary")
    found = [(*r[:4], hashlib.sha256(r.kept).hexdigest()) for r in repeats.remove_repeats(table, least=100).collect()]
    assert sorted(found, key=str) == brute(docs, 100)


def test_passage_in_very_many_texts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 20)
    pick = random.Random(9)
    noise = lambda n: "".join(pick.choices("abcdefgh é\n", k=n))
    passage = noise(230)
    docs = [(i, noise(pick.randrange(90)) + passage[pick.randrange(60):] + noise(pick.randrange(90))) for i in range(150)]
    docs += [(200 + i, noise(40) + docs[i][1][-150:]) for i in range(0, 150, 7)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = [(*r[:4], hashlib.sha256(r.kept).hexdigest()) for r in repeats.remove_repeats(table, least=100).collect()]
    assert sorted(found, key=str) == brute(docs, 100)


def test_maximal_repeats_have_all_occurrences():
    groups = {(n, tuple(sorted(p.tolist()))) for n, p in repeats.maximal_repeats([b"xabcdey", b"zabcdew", b"qabcr"], 3)}
    assert groups == {(5, (1, 8)), (3, (1, 8, 15))}


def test_no_texts(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
