"""Secrets in texts: known shapes, and strings that a tokenizer finds random.

Known shapes are assignments to a secret-like name, access keys and long
hexadecimal runs.  For the rest, a byte-level vocabulary serves as a model of
ordinary text: words and names take few tokens for their length, random
strings many.  A run of key characters is a secret when it has few characters
per token, unless it is a digest or an identifier of a known form.  Of runs that
are built like names, only the words count, written as in running text: joining
marks and capitals would make ordinary names look random.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.text_batches import map_texts

KINDS = ("assign", "access", "hex", "random")  # the order among spans with one start
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED = 12
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Digests (32 to 128 hexadecimal digits), UUIDs, and numbers such as dates.
HARMLESS = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[-_=+/0-9]+")
# Words and numbers in one of the usual ways to join them.
NAME = re.compile(
    r"[-_=+/]*(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)[-_=+/]+)*(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)[-_=+/]*"
    r"|[a-z]*(?:[A-Z][a-z]+)*[0-9]*")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
ALPHABET = "abcdefghijklmnopqrstuvwxyz"
MAX_CHARS_PER_TOKEN = 2.2
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def vocabulary(rank_file: str):
    """The tiktoken encoding with the ranks of a file."""
    import tiktoken

    with open(rank_file, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(rank_file, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def looks_random(run: str, encoding, max_chars_per_token: float) -> bool:
    """Whether a run of key characters has few characters per token."""
    if HARMLESS.fullmatch(run):
        return False
    if not NAME.fullmatch(run):
        return len(run) < max_chars_per_token * len(encoding.encode_ordinary(run))
    # single letters and stretches of the alphabet are no sign of either
    words = [word for word in map(str.lower, WORD.findall(run)) if word not in ALPHABET]
    tokens = encoding.encode_ordinary("".join(f" {word}" for word in words))
    return sum(map(len, words)) < max_chars_per_token * len(tokens)


def find_secrets(text: str, encoding, max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, in code points, sorted by start and kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for m in CANDIDATE.finditer(text):
        if looks_random(m[0], encoding, max_chars_per_token):
            found.append((m.start(), 3, m.end()))
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(found)]


def scan_secrets(docs: DataFrame, rank_file: str, max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The secrets of each text.

    Returns the id column and ``secrets``, an array of (start, end, kind) with
    code-point positions, end exclusive, sorted by start and then kind; spans
    of different kinds may overlap.  A row per row; a null or empty text has an
    empty array.  ``rank_file`` must be readable under that path on every
    executor.
    """
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])

    def scan(texts: pa.Array) -> dict:
        encoding = vocabulary(rank_file)
        return {"secrets": pa.array([[dict(zip(("start", "end", "kind"), s))
                                      for s in find_secrets(text, encoding, max_chars_per_token)]
                                     for text in texts.to_pylist()], pa.list_(span))}

    return map_texts(docs, id_column, text_column, scan, "secrets array<struct<start:int,end:int,kind:string>>")


def spans_text(secrets) -> F.Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: F.Column, secrets: F.Column, mark: str = "[secret]") -> F.Column:
    """``text`` with each run of overlapping spans replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"))
    walked = F.aggregate(secrets, start, lambda done, s: F.struct(
        F.greatest(done["at"], s["end"]).alias("at"),
        F.when(s["start"] < done["at"], done["kept"]).otherwise(
            F.array_append(done["kept"], F.substring(text, done["at"] + 1, s["start"] - done["at"]))).alias("kept")),
        lambda done: F.array_append(done["kept"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, F.array_join(walked, mark)).otherwise(text)
