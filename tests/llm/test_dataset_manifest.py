"""Proofs of single rows against a tree built with plain Python."""

import hashlib
import os
import zlib

import pytest

from tallyhall.llm import jobs


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    texts = [None if value is None else str(value) for value in row]
    return sha(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def tree(nodes):
    """The top node, and each leaf's siblings (what stands left and right of it, level by level)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            start = place // 8 * 8
            paths[leaf].append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + 8])))
            at[leaf] = place // 8
        nodes = [sha(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(docs):
    """Rows of (doc_id, source, lang, n_chars, text)."""
    langs = sorted({d[2] for d in docs}, key=lambda lang: (lang is not None, (lang or "").encode()))
    own = {lang: sorted((d for d in docs if d[2] == lang), key=lambda d: (d[0] is not None, d[0] or 0, leaf_of(d)))
           for lang in langs}
    trees = {lang: tree([leaf_of(d) for d in own[lang]]) for lang in langs}
    root, upper = tree([trees[lang][0] for lang in langs])
    found = []
    for lang, above in zip(langs, upper):
        subroot, paths = trees[lang]
        for doc, path in zip(own[lang], paths):
            path = path + above
            changed = doc[0] is not None and zlib.crc32(str(doc[0]).encode()) % 3 == 0 and doc[4] is not None
            small = "".join(c.lower() if "A" <= c <= "Z" else c for c in doc[4]) if changed else doc[4]
            node = leaf_of((*doc[:4], small))
            for left, right in path:
                node = sha(left, node, right)
            found.append((doc[0], leaf_of(doc), subroot, root, sha(*(a + b for a, b in path)), node, node == root))
    return found


def result(spark, folder, docs):
    rows = [(*doc, "extra", "extra") for doc in docs]
    schema = "doc_id long, source string, lang string, n_chars long, text string, root string, path string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    return sorted(map(tuple, jobs.prove_documents_job(spark, folder).collect()), key=str)


ODD = [(i, f"s{i % 3}", "en", i, f"Text {i} É") for i in range(70)] + [
    (100, None, None, None, None), (101, "", None, 0, ""), (102, "s", "", 1, "Alone"), (103, "s", "ü", 1, "X" * 100_000),
    (None, "s", "de", 1, "No id"), (None, "s", "de", 1, "No id"), (104, "s", "de", 1, "Same id"), (104, "s", "de", 1, "Same Id")]


@pytest.mark.parametrize("docs", [ODD, ODD[:1], ODD[:8], ODD[:9], []], ids=["odd", "one", "full run", "run and one", "none"])
def test_proofs_equal_a_tree_built_by_hand(spark, scratch, docs):
    assert result(spark, scratch, docs) == sorted(expected(docs), key=str) if docs else result(spark, scratch, docs) == []


def test_changed_documents_fail(spark, small_dir):
    rows = jobs.prove_documents_job(spark, small_dir).collect()
    docs = {d.doc_id: d for d in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}
    assert len(rows) == len(docs)
    for row in rows:
        text = docs[row.doc_id].text or ""
        changed = zlib.crc32(str(row.doc_id).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in text)
        assert row.verified is not changed
