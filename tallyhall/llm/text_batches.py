"""Run a Python function over a column of texts, a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20  # texts handled together; one longer text is a slice of its own


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive runs of texts that hold about ``limit`` bytes."""
    start = size = 0
    for i, n in enumerate(pc.binary_length(column).to_pylist()):
        if size and size + (n or 0) > limit:
            yield start, i
            start, size = i, 0
        size += n or 0
    if start < len(column):
        yield start, len(column)


def map_texts(docs: DataFrame, id_column: str, text_column: str,
              function: Callable[[pa.Array], dict], results: str) -> DataFrame:
    """The id column and the columns that ``function`` makes from the texts.

    ``function`` gets the texts of a slice as an Arrow array without nulls (a
    null text counts as empty) and returns one value per text for each column
    named in the DDL string ``results``.  Rows keep their order and number.
    """
    given = docs.select(F.col(id_column), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("_text"))
    names = [field.split()[0] for field in results.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                made = function(batch.column(1).slice(start, stop - start))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), *(pa.array(made[n]) for n in names)],
                    names=[id_column, *names])

    return given.mapInArrow(run, f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, {results}")
