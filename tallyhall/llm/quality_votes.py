"""Quality of texts by weak supervision.

Rules look at one trait each and vote good, bad or not at all.  How far a vote
can be trusted is estimated from all texts without labels: the vote patterns
are counted, and expectation-maximisation fits, for good and for bad texts,
how often each rule votes which way.  A text is kept when the posterior
probability that it is good is at least one half, and it does not fail the
base limits (too short, or mostly repeats of its own word runs).

The patterns number at most 3 to the power of the rules, whatever the number
of texts; only they come to Spark's driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.columns import WHITE_SPACE, count_of, let, words_of
from tallyhall.session import new_run_dir

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
RUN = 8  # words in a run that is looked for again in the same text


def repeated_words(words: Column) -> Column:
    """Number of words inside a run of ``RUN`` words that the text has twice or more."""
    def covered(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        twice = let(ordered, lambda o: F.filter(o, lambda e, i: F.coalesce(
            (F.get(o, i - 1)["run"] == e["run"]) | (F.get(o, i + 1)["run"] == e["run"]),
            F.get(o, i - 1)["run"] == e["run"], F.get(o, i + 1)["run"] == e["run"], F.lit(False))))
        starts = F.sort_array(F.transform(twice, lambda e: e["at"]))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda done, at: F.struct((at + RUN).alias("end"),
                                      (done["n"] + at + RUN - F.greatest(done["end"], at)).alias("n")),
            lambda done: done["n"])

    def runs_of(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - (RUN - 1)),
                           lambda i: F.xxhash64(F.slice(hashes, i, RUN)))

    runs = let(F.transform(words, lambda w: F.xxhash64(w)), runs_of)
    return F.when(F.size(words) <= RUN, 0).otherwise(
        let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r))))


def traits(text: Column) -> Column:
    """Counts that the rules and the base limits look at."""
    def count(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
            count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
            let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.array_distinct(words)).cast("long").alias("n_distinct"),
            F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
            F.length(F.regexp_replace(text, r"[\p{L}\p{N}\s]+", "")).cast("long").alias("n_other"),
            count_of(text, "!?").cast("long").alias("n_marks"),
            count_of(text, ".!?。").cast("long").alias("n_stops"))

    return let(words_of(text), count)


def rules(t: Column) -> dict[str, tuple[Column, Column]]:
    """Conditions for a bad and for a good vote; with neither, the rule abstains."""
    n = t["n_words"]
    return {
        "symbols": (10 * t["n_symbols"] > n, 50 * t["n_symbols"] <= n),
        "letters": (10 * t["n_other"] > t["word_chars"], 20 * t["n_other"] <= t["word_chars"]),
        "capitals": (4 * t["n_capitals"] > t["word_chars"], 10 * t["n_capitals"] <= t["word_chars"]),
        "marks": (8 * t["n_marks"] > n, 50 * t["n_marks"] <= n),
        "variety": (5 * t["n_distinct"] < n, 2 * t["n_distinct"] >= n),
        "repeats": (10 * t["n_repeat_words"] > n, t["n_repeat_words"] == 0),
        "lines": (t["n_dup_lines"] >= 3, t["n_dup_lines"] == 0),
        "sentences": ((n >= 60) & (60 * t["n_stops"] < n), (50 * t["n_stops"] >= n) & (2 * t["n_stops"] < n)),
    }


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], tolerance: float = 1e-6):
    """Log-odds of a good text: a constant, and for each rule those of its bad and of its good vote.

    ``patterns`` are votes (-1 bad, 0 none, 1 good) with their number of texts.
    Expectation-maximisation starts from texts without a bad vote as good, and
    ends when no estimate moves by more than ``tolerance``.  One pseudo-count
    for each outcome keeps estimates off 0 and 1.
    """
    good = [float(min(votes, default=0) >= 0) for votes, _ in patterns]
    weights: list[float] = []
    while True:
        total = [1.0 + sum(n * abs(c - g) for (_, n), g in zip(patterns, good)) for c in (0, 1)]
        new = [math.log(total[0] / total[1])]
        for rule in range(len(patterns[0][0]) if patterns else 0):
            seen = {(v, c): 1.0 + sum(n * abs(c - g) for (votes, n), g in zip(patterns, good) if votes[rule] == v)
                    for v in (-1, 1) for c in (0, 1)}
            cast = [seen[-1, c] + seen[1, c] for c in (0, 1)]
            new += [math.log(seen[v, 0] / cast[0]) - math.log(seen[v, 1] / cast[1]) for v in (-1, 1)]
        if weights and max(abs(a - b) for a, b in zip(new, weights)) <= tolerance:
            return new[0], list(zip(new[1::2], new[2::2]))
        weights = new
        odds = [weights[0] + sum(weights[2 * r + 1 + (v > 0)] for r, v in enumerate(votes) if v)
                for votes, _ in patterns]
        good = [1 / (1 + math.exp(-max(-500.0, min(500.0, o)))) for o in odds]


def rate_quality(docs: DataFrame, kept: list[str], text_column: str = "text") -> DataFrame:
    """Each text's traits, votes and probability of good quality.

    Returns ``doc`` (a struct of the ``kept`` columns), ``traits``, ``votes``
    (-1 bad, 0 none, 1 good), ``quality`` (0 to 1), ``base_failed`` and
    ``passed``, a row per row.  A null or empty text has no words and fails.
    The traits are written once under the shared work folder.
    """
    path = new_run_dir(docs.sparkSession, "quality")
    found = docs.select(F.struct(*kept).alias("doc"), traits(F.coalesce(F.col(text_column), F.lit(""))).alias("traits"))
    named = rules(F.col("traits"))
    found.withColumn("votes", F.array(*(F.when(bad, -1).when(good, 1).otherwise(0) for bad, good in named.values()))
                     ).write.parquet(path)
    rated = docs.sparkSession.read.parquet(path)
    prior, weights = fit_votes([(tuple(r.votes), r["count"]) for r in rated.groupBy("votes").count().collect()])
    odds = sum((F.when(F.col("votes")[i] < 0, bad).when(F.col("votes")[i] > 0, good).otherwise(0.0)
                for i, (bad, good) in enumerate(weights)), F.lit(prior))
    t = F.col("traits")
    return (rated.withColumn("quality", 1 / (1 + F.exp(-odds)))
            .withColumn("base_failed", (t["n_words"] < MIN_WORDS)
                        | (100 * t["n_repeat_words"] > MAX_REPEATED_PERCENT * t["n_words"]))
            .withColumn("passed", ~F.col("base_failed") & (F.col("quality") >= 0.5)))
