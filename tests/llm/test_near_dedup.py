"""Near-duplicate groups against all pairs of a small table."""

import os
import random
import re

from tallyhall.llm import jobs, near_dedup


def brute_groups(docs):
    sets = []
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(docs)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 85 * len(one | sets[j]):
                group[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(docs):
        least[top(i)] = min(x for x in (doc_id, least.get(top(i))) if x is not None)
    return sorted((doc_id, len(sets[i]), least[top(i)]) for i, (doc_id, _) in enumerate(docs))


def test_whole_table(spark, small_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()]
    rows = jobs.find_near_duplicates_job(spark, small_dir).collect()
    assert sorted(r[:3] for r in rows) == brute_groups(docs)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_chains_copies_and_odd_texts(spark):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    docs, text = [], pick.choices(words, k=150)
    for i in range(60):  # each text changes a word of the one before it
        docs.append((500 - i, " ".join(text)))
        text[pick.randrange(150)] = pick.choice(words)
    docs += [(i, " ".join(pick.choices(words, k=80))) for i in range(30)]
    docs += [(600, None), (601, ""), (602, " \n"), (603, "two words"), (604, "Two\tWORDS"), (605, "two words")] * 2
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, set_id string")
    assert sorted(tuple(r) for r in near_dedup.find_groups(table).collect()) == brute_groups(
        [d for d in docs])


def test_no_texts(spark):
    assert near_dedup.find_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def crowd(pick, pairs, same=270, own=30, kept=7):
    """Made-up texts that share a template; of each pair, the second keeps some of the first's own words."""
    template, docs = [f"t{i}" for i in range(same)], []
    for k in range(pairs):
        words = [f"o{pick.randrange(10 ** 9)}" for _ in range(own)]
        docs += [(2 * k, " ".join(template + words)), (2 * k + 1, " ".join(template + words[:kept] + [f"x{w}" for w in words[kept:]]))]
    return docs


def test_links_in_a_crowd_of_almost_linked_texts(spark, monkeypatch):
    docs = crowd(random.Random(1), 150)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    want = {(i, i - i % 2) for i in range(len(docs))}
    assert {(d, c) for d, _, c in brute_groups(docs)} == want  # pairs are linked, the crowd is not
    assert {(r.doc_id, r.component_id) for r in near_dedup.find_groups(table).collect()} == want
    monkeypatch.setattr(near_dedup, "BLOCK", 32)  # the same in many small blocks
    assert {(r.doc_id, r.component_id) for r in near_dedup.find_groups(table).collect()} == want


def test_a_large_group_and_its_outsiders_in_blocks(spark, monkeypatch):
    pick = random.Random(2)
    base, docs = [f"b{i}" for i in range(400)], []
    for i in range(300):  # most are linked with each other, some only with a few
        words = list(base)
        for _ in range(1 if i % 10 else 9):
            words[pick.randrange(400)] = f"n{pick.randrange(10 ** 9)}"
        docs.append((i, " ".join(words)))
    monkeypatch.setattr(near_dedup, "BLOCK", 32)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(map(tuple, near_dedup.find_groups(table).collect())) == brute_groups(docs)


def test_missing_ids(spark):
    docs = [(None, text) for _, text in crowd(random.Random(3), 20)] * 2 + [(9, "one more text of seven words here"), (None, "one more text of seven words here")]
    rows = near_dedup.find_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert len(rows) == len(docs) and {(r.doc_id, r.component_id) for r in rows} == {(None, None), (9, 9), (None, 9)}


def test_no_task_runs_two_python_steps(spark, monkeypatch):
    """Each takes a worker of its own, and its memory, on every core."""
    plans, save = [], near_dedup.Scratch.save

    def noted(scratch, table):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return save(scratch, table)

    monkeypatch.setattr(near_dedup.Scratch, "save", noted)
    docs = spark.createDataFrame([(n, f"one two three four five six {n % 2}") for n in range(6)], "doc_id long, text string")
    near_dedup.find_groups(docs).collect()
    steps = [part.count("MapInArrow") for plan in plans for part in plan.split("Exchange")]
    assert max(steps) == 1
