"""Licence notices in texts: named phrases, and blocks that contain a template.

A template is a notice's set of words.  A block (a sentence, which may run over
several lines, or a paragraph without sentence marks) meets it when it holds at
least ``MIN_CONTAINED`` percent of those words.  The search is
an exact set-similarity join: words are ordered by the number of texts that
hold them, rarest first, and only the first few words of a template and of a
block need to meet for the pair to be compared.  Length and position filters
drop pairs that cannot reach the needed overlap.  A short notice must also make
up most of the words of its block.  The templates are a fixed
table of a few rows, so their side is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.columns import let

# Phrases that name a licence, by label.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

# Notices by label, as these licences word them.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "You may not use this file except in compliance with the License"),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License "
               "is distributed on an AS IS BASIS, without warranties or conditions of any kind"),
    ("gpl", "Licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software"),
    ("apache", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "You should have received a copy of the GNU General Public License along with this program"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer"),
    ("bsd", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
            "following disclaimer in the documentation and/or other materials provided with the distribution"),
    ("bsd", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
            "promote products derived from this software without specific prior written permission"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]
MIN_CONTAINED = 85  # percent of a template's words
# The few words of a short notice also stand in sentences about other things, so they must make up most of the block.
SHORT_NOTICE, MIN_SHARE = 10, 60  # words, and percent of a block's words
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# White space after a sentence, and lines without words, such as those of comment marks only.
BLOCK_ENDS = (r"(?<=[.!?;])[\x20\x09\r\n]+"
              r"|(?>\r\n|[\r\n])(?:[\x00-\x09\x0B\x0C\x0E-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*+(?>\r\n|[\r\n]))+")


def words(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return F.array_remove(F.split(F.translate(text, CAPITALS, SMALL), BETWEEN_WORDS), "")


def phrase_places(own: Column) -> Column:
    """(first word, label) of each place where the words of a phrase follow each other."""
    def places(label: str, phrase: list[str]) -> Column:
        def starts(i: Column) -> Column:
            return F.forall(F.array(*(F.coalesce(F.get(own, i + k) == word, F.lit(False))
                                      for k, word in enumerate(phrase))), lambda same: same)

        at = F.filter(F.transform(own, lambda w, i: F.when(w == phrase[0], i)), lambda i: i.isNotNull())
        return F.transform(F.filter(at, starts),
                           lambda i: F.struct(i.cast("long").alias("at"), F.lit(label).alias("label")))

    none = F.array().cast("array<struct<at:bigint,label:string>>")
    return F.concat(*(F.when(F.array_contains(own, phrase.split()[0]), places(label, phrase.split())).otherwise(none)
                      for label, phrase in PHRASES.items()))


def ranked_words(texts: DataFrame) -> list[str]:
    """The words of all templates, those in the fewest texts first."""
    held = sorted({w for _, text in TEMPLATES for w in plain_words(text)})
    known = F.array(*map(F.lit, held))
    counts = dict(texts.select(F.explode(F.array_intersect(known, words(F.col("text")))).alias("word"))
                  .groupBy("word").count().collect())  # at most one row for each template word
    return sorted(held, key=lambda w: (counts.get(w, 0), w))


def plain_words(text: str) -> set[str]:
    return set("".join(c if c.isalnum() else " " for c in text.lower()).split())


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence phrases and template matches of each text.

    Returns the id column, ``n_words``, ``places`` (first word and label of
    each named phrase) and ``matches`` (label and contained share of each block
    that meets a template), a row per row.  A null or empty text has no words
    and empty arrays.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    order = ranked_words(texts)
    rank = {w: i for i, w in enumerate(order)}
    heads = []
    for number, (label, text) in enumerate(TEMPLATES):
        own = sorted(plain_words(text), key=rank.get)
        needed = -(-MIN_CONTAINED * len(own) // 100)
        longest = 100 * len(own) // MIN_SHARE if len(own) < SHORT_NOTICE else None
        heads += [(word, i, number, label, own, needed, longest) for i, word in enumerate(own[:len(own) - needed + 1])]
    templates = docs.sparkSession.createDataFrame(
        heads, "word string, place int, template int, label string, own array<string>, needed int, longest int")
    ranked, first = F.array(*map(F.lit, order)), F.array(*map(F.lit, sorted({h[0] for h in heads})))

    blocks = F.filter(F.transform(F.split("text", BLOCK_ENDS), lambda b: F.array_distinct(words(b))),
                      lambda b: F.arrays_overlap(b, first))
    # array_intersect keeps the order of its first argument: the template words of a block, rarest first
    blocks = F.transform(blocks, lambda b: F.struct(F.size(b).alias("size"), F.array_intersect(ranked, b).alias("held")))
    scanned = texts.select(
        F.monotonically_increasing_id().alias("row"), "id",
        let(words(F.col("text")), lambda own: F.struct(
            F.size(own).cast("long").alias("n_words"), phrase_places(own).alias("places"),
            F.arrays_overlap(own, first).alias("likely"))).alias("seen"),
        F.col("text"))
    scanned = scanned.select("row", "id", "seen.n_words", "seen.places",
                             F.explode_outer(F.when(F.col("seen.likely"), blocks)).alias("block"))
    # The place of a word among the template words is at most its place in the whole
    # block's order, where words outside all templates come last.
    pairs = scanned.select("row", "id", "n_words", "places", "block", F.posexplode_outer("block.held").alias("at", "word"))
    joined = pairs.join(F.broadcast(templates), (pairs.word == templates.word)
                        & (pairs.block["size"] >= templates.needed)
                        & (templates.longest.isNull() | (pairs.block["size"] <= templates.longest))
                        & (pairs["at"] <= pairs.block["size"] - templates.needed)
                        & (F.least(F.size("own") - F.col("place"), pairs.block["size"] - pairs["at"]) >= templates.needed),
                        "left")
    contained = F.size(F.array_intersect("own", "block.held"))
    match = F.when(contained >= F.col("needed"),
                   F.struct("template", "label", (contained / F.size("own")).alias("share")))
    return (joined.select("row", "id", "n_words", "places", match.alias("match"))
            .groupBy("row").agg(F.first("id").alias(id_column), F.first("n_words").alias("n_words"),
                                F.first("places").alias("places"), F.collect_set("match").alias("matches"))
            .drop("row"))
