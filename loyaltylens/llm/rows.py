"""Add columns that Python computes from the text column, batch by batch, keeping rows in place."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Texts are handed over in runs of about so many bytes, which bounds a task's memory.
RUN_BYTES = 4 << 20


def runs(texts: pa.Array) -> list[pa.Array]:
    """``texts`` in order, cut into runs of about ``RUN_BYTES``; a longer text is a run of its own."""
    filled = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // RUN_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(texts)]
    return [texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:])]


def add_columns(docs: DataFrame, added: str, compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``docs`` with the columns of the schema ``added``, which ``compute`` returns for an array of texts.

    Columns that already have one of these names are replaced.
    """
    new = StructType.fromDDL(added)
    kept = docs.withColumn("text", F.col("text").cast("string")).drop(*new.names)
    place = kept.columns.index("text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            computed = map(pa.concat_arrays, zip(*map(compute, runs(batch.column(place)))))
            yield pa.RecordBatch.from_arrays([*batch.columns, *computed], [*batch.schema.names, *new.names])

    return kept.mapInArrow(scan, StructType(kept.schema.fields + new.fields))
