"""Operators made of Spark's own functions, against brute force and labels."""

import os
import re
from collections import Counter

from tallyhall.llm import jobs, license_match, quality_votes

ODD_TEXTS = [None, "", " \n\t ", "one", "a b c d e f g h " * 3, "x\n\nx\n x\nx", "same words here " * 400,
             "The MIT License. mit\nLICENSE and the Mit-license", "éé öö 中文 | # $ & *", "w " * 20_000]


def docs_of(spark, texts):
    # clashing extra columns, null ids and repeated rows
    rows = [(i if i else None, text, 5) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, traits int")


def brute_traits(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if counts[run] > 1:
            covered.update(range(i, i + 8))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered))


def test_traits_equal_brute_force(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in jobs.rate_quality_job(spark, small_dir).collect():
        assert row[1:6] == brute_traits(texts[row.doc_id])
    for row in quality_votes.rate_quality(docs_of(spark, ODD_TEXTS), ["doc_id", "traits"]).collect():
        t = row.traits
        assert (t.n_words, t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words) == brute_traits(
            ODD_TEXTS[row.doc.doc_id or 0] or "")


def test_quality_against_labels(spark):
    """The labels were never used to fit; short texts fail by the base limits and are left out."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rated = jobs.rate_quality_job(spark, folder).where("n_words >= 20").withColumnRenamed("quality", "p")
    rows = rated.join(spark.read.parquet(os.path.join(folder, "labels.parquet")), "doc_id").collect()
    good, bad = [r.kept for r in rows if r.quality], [r.kept for r in rows if not r.quality]
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.05 * len(bad)


def test_no_texts(spark):
    empty = docs_of(spark, ODD_TEXTS).limit(0)
    assert quality_votes.rate_quality(empty, ["doc_id"]).count() == 0
    assert license_match.find_licenses(empty).count() == 0


def test_license_phrases_and_templates(spark):
    texts = [None, "", "The MIT License. mit\nLICENSE and the Mit-license",
             "Some text. This work is licensed under the GNU General Public License, version 3. More text.",
             "Released under the BSD license", "We hold a general public license meeting",
             "Redistribution and use in source and binary forms with or without modification are permitted provided "
             "that the following conditions are met", "word " * 30_000]
    found = {r.doc_id or 0: r for r in license_match.find_licenses(docs_of(spark, texts)).collect()}
    places = {i: sorted((p["at"], p.label) for p in r.places) for i, r in found.items()}
    assert places[2] == [(1, "mit"), (3, "mit"), (7, "mit")] and places[5] == [(3, "gpl")] and places[3] == [(9, "gpl")]
    assert {i: {m.label for m in r.matches} for i, r in found.items() if r.matches} == {3: {"gpl"}, 6: {"bsd"}}
    assert found[7].n_words == 30_000 and found[1].n_words == 0


def test_sentences_about_licences_are_no_notices(spark):
    texts = ["none", "Released by its authors under a different license than the MIT one.",
             "The library was released under the MIT license."]
    found = {r.doc_id or 0: {m.label for m in r.matches} for r in license_match.find_licenses(docs_of(spark, texts)).collect()}
    assert found == {0: set(), 1: set(), 2: {"mit"}}


def test_wrapped_notices(spark):
    import textwrap

    long = [(label, text) for label, text in license_match.TEMPLATES if len(text) > 70]
    texts, labels = ["none"], [None]
    for label, text in long:
        for mark, end in (("", "\n"), (" * ", "\n"), ("# ", "\r\n"), ("// ", "\n")):
            lines = ["First line", "", *textwrap.wrap(text, 40), "", "Last line"]
            texts.append(end.join(mark + line for line in lines))
            labels.append(label)
    # the words of a notice in two paragraphs are none
    words = long[0][1].split()
    texts += [f"{' '.join(words[:12])}{gap}{' '.join(words[12:])}" for gap in ("\n\n", "\r\n\r\n", "\n# \n")]
    labels += [None] * 3
    for row in license_match.find_licenses(docs_of(spark, texts)).collect():
        assert {m.label for m in row.matches} == {labels[row.doc_id or 0]} - {None}, texts[row.doc_id or 0]


def test_template_join_equals_brute_force(spark):
    import random

    pick = random.Random(5)
    vocabulary = sorted({w for _, t in license_match.TEMPLATES for w in license_match.plain_words(t)}) + ["foo", "bar"]
    texts = ["none"]
    for _ in range(150):
        words = sorted(license_match.plain_words(pick.choice(license_match.TEMPLATES)[1]))
        words = [w for w in words if pick.random() > 0.1] + pick.choices(vocabulary, k=pick.randrange(6))
        pick.shuffle(words)
        texts.append(" ".join(words))
    for row in license_match.find_licenses(docs_of(spark, texts)).collect():
        own = license_match.plain_words(texts[row.doc_id or 0])
        expected = {n for n, (_, t) in enumerate(license_match.TEMPLATES)
                    if 100 * len(own & license_match.plain_words(t)) >= 85 * len(license_match.plain_words(t))
                    and (len(license_match.plain_words(t)) >= 10 or 60 * len(own) <= 100 * len(license_match.plain_words(t)))}
        assert {m.template for m in row.matches} == expected
