"""Repeated sentence spans, benchmark leaks and the whole preparation."""

import os
import random
import re

from pyspark.sql import functions as F

import corpus_pipeline
from tallyhall.llm import decontaminate, jobs, sentence_spans


def sentences(pick, n):
    words = ["".join(pick.choices("abcdefghij", k=5)) for _ in range(n)]
    return " ".join(w + ("." if i % 6 == 5 else "") for i, w in enumerate(words))


def test_repeated_spans_stay_in_the_first_text(spark):
    pick = random.Random(4)
    passage, texts = sentences(pick, 60), {}
    for i in range(6):
        texts[i] = f"{sentences(pick, 30)}. {passage} {sentences(pick, 30)}"
    texts |= {10: None, 11: "", 12: "Short. Text.", 13: "Short. Text.", 14: sentences(pick, 40)}
    table = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, place int")
    rows = {r.doc_id: r for r in sentence_spans.remove_repeated_spans(table).collect()}
    assert all(rows[i].kept_text == (texts[i] or "") and not rows[i].n_removed for i in (0, 10, 11, 12, 13, 14))
    for i in range(1, 6):
        left = re.sub(r"\s+", " ", rows[i].kept_text)
        assert passage[40:-40] not in left and left.startswith(texts[i][:100]) and left.endswith(texts[i][-100:])


def test_repeated_spans_of_few_parts(spark):
    pick = random.Random(8)
    words = lambda n: " ".join("".join(pick.choices("abcdefghij", k=5)) for _ in range(n))
    signs = lambda n: "".join(chr(pick.randrange(0x4E00, 0x9000)) for _ in range(n))
    passages = [words(60) + ".", f"{words(25)}. {words(4)}.", f'"{words(9)}." ({words(9)}.) "{words(9)}!"',
                "".join(signs(12) + mark for mark in "，。！？") + f"「{signs(15)}。」"]
    for passage in passages:
        texts = [f"{words(8)}. {passage} {words(8)}." for _ in range(3)]
        if passage is passages[-1]:
            texts = [f"{signs(9)}。{passage}{signs(9)}。" for _ in range(3)]
        table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
        kept = {r.doc_id: r.kept_text for r in sentence_spans.remove_repeated_spans(table).collect()}
        assert kept[0] == texts[0]
        for i in (1, 2):
            assert "".join(kept[i].split()) == "".join(texts[i].replace(passage, "").split())
    short = f"{words(7)}. {words(7)}."  # a whole text
    table = spark.createDataFrame([(1, short), (2, short)], "doc_id long, text string")
    assert {r.doc_id: r.kept_text.strip() for r in sentence_spans.remove_repeated_spans(table).collect()} == {1: short, 2: ""}


def test_leaks_of_a_whole_table_equal_a_search_by_text(spark, small_dir):
    read = lambda name: spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).collect()
    items = {r.item_id: r.text for r in read("benchmark")}
    plain = {(d.doc_id, i) for d in read("documents") for i, text in items.items() if text in d.text}
    found = {(r.doc_id, r.item_id) for r in jobs.find_leaks_job(spark, small_dir).collect()}
    assert plain and plain <= found and {d for d, _ in found} == {d for d, _ in plain}


def test_changed_passages(spark):
    pick = random.Random(6)
    item = [f"w{pick.randrange(900)}" for _ in range(60)]
    changed = item[:30] + ["other"] + item[31:]
    pad = lambda: [f"v{pick.randrange(900)}" for _ in range(50)]
    longer, shorter = item[:20] + ["one", "two", "three"] + item[20:], item[:40] + item[43:]
    docs = [(1, " ".join(pad() + item + pad())), (2, " ".join(pad() + changed + pad())), (3, " ".join(pad() + item[:30])),
            (4, None), (5, ""), (6, " ".join(item)), (7, " ".join(pad())), (8, " ".join(pad() + longer + pad())),
            (9, " ".join(pad() + shorter + pad()))]
    benchmark = spark.createDataFrame([(9, " ".join(item)), (10, None), (11, "")], "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    places = {r.doc_id: (r.item_id, r.word) for r in found}
    assert places == {1: (9, 50), 2: (9, 50), 6: (9, 0), 8: (9, 50), 9: (9, 50)}


def test_short_items_are_phrases(spark):
    docs = [(1, "He asked: What is entropy in a closed box and why does it grow"), (2, "what is, entropy"), (3, "what is entropy"),
            (4, "yes it is so and they all said yes"), (5, "yes"), (6, "is entropy")]
    items = [(1, "what is entropy"), (2, "yes"), (3, "in a closed box")]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.word) for r in found.collect()) == [(1, 1, 2), (1, 3, 5), (3, 1, 0), (5, 2, 0)]


def test_texts_that_share_an_id_and_a_short_hash(spark):
    texts = spark.range(400_000).selectExpr("concat('Number ', id, repeat(' is said again', 8), '.') AS text")
    one, two = texts.groupBy(F.hash("text")).agg(F.collect_list("text").alias("texts")).where("size(texts) > 1").first().texts[:2]
    docs = spark.createDataFrame([(5, one), (5, two), (1, f"{one} The end of this is another.")], "doc_id long, text string")
    assert {r.kept_text.strip() for r in sentence_spans.remove_repeated_spans(docs).where("doc_id = 5").collect()} == {"", two}


def test_stages_tell_rows_with_one_id_apart(spark, small_dir):
    pick = random.Random(3)
    words = lambda n: [f"w{pick.randrange(9000)}" for _ in range(n)]
    item = spark.read.parquet(os.path.join(small_dir, "benchmark.parquet")).where("length(text) > 100").first().text
    base = words(110)
    near = base[:50] + ["other"] + base[51:80] + ["more"] + base[81:]  # 96 of 116 shingles are common
    texts = {"leak": item, "clean": " ".join(words(50)), "third": " ".join(words(50)), "base": " ".join(base),
             "near": " ".join(near)}
    rows = [(None, "leak"), (None, "clean"), (5, "leak"), (5, "third"), (7, "base"), (None, "near"), (None, None)]
    docs = spark.createDataFrame([(i, texts.get(name), "x") for i, name in rows], "doc_id long, text string, lang string")
    names = {text: name for name, text in texts.items()}
    left = lambda stage: {(r.doc_id, names.get(r.text)) for r in stage(spark, docs, small_dir).collect()}
    assert left(corpus_pipeline.drop_benchmark_leaks) == set(rows) - {(None, "leak"), (5, "leak")}
    assert left(corpus_pipeline.drop_near_copies) == set(rows) - {(None, "leak"), (None, "near")}


def test_stages_keep_clean_documents(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    columns, left = docs.columns, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, small_dir)
        assert sorted(left.columns) == sorted(columns), name
    texts = [r.text for r in left.collect()]
    assert docs.count() * 0.5 < len(texts) and not any(re.search(r"\b[0-9a-f]{16,}", t) for t in texts)
    assert len(set(texts)) == len(texts)
