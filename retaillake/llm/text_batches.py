"""Handing texts to Python in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from retaillake.llm.tables import fresh

#: Bytes of text that a function sees at a time; a longer text comes alone.
CHUNK_BYTES = 4 << 20
#: Rows and bytes of one Arrow batch between Spark and Python.
BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(32 << 20),
}


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that the strings of ``column`` in each part add up to ``limit`` bytes at most."""
    for batch in batches:
        start = total = 0
        for i, size in enumerate(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()):
            if i > start and total + size > limit:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start)


def prepare_workers(df: DataFrame) -> None:
    """Has the session of ``df`` hand out Arrow batches of bounded rows and bytes.

    Python workers also look for this package where the caller found it, which
    is enough wherever that folder is shared; else send the package with the job.
    """
    home = str(Path(__file__).resolve().parents[2])
    df.sparkSession.sparkContext.environment.setdefault("PYTHONPATH", home)
    for key, value in BATCH_CONF.items():
        df.sparkSession.conf.set(key, value)


def with_text_columns(df: DataFrame, function: Callable[[list[str | None]], Sequence], schema: str,
                      drop_text: bool = False, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Adds columns that ``function`` computes from ``text``.

    ``function`` takes a list of texts and returns one list or array for each
    field of ``schema``. Texts come in chunks of ``chunk_bytes``, so memory
    doesn't grow with the size of a partition. A new column whose name is taken
    gets underscores in front; see :func:`retaillake.llm.tables.fresh`.
    """
    prepare_workers(df)
    new = StructType.fromDDL(schema)
    kept = [c for c in df.columns if not (drop_text and c == "text")]
    names = fresh(df.select(*kept), *new.names)
    for field, name in zip(new.fields, names, strict=True):
        field.name = name
    out = StructType(df.select(*kept).schema.fields + new.fields)
    types = [f.dataType.simpleString() for f in new.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = {"double": pa.float64(), "bigint": pa.int64(), "int": pa.int32(), "string": pa.string(),
                 "boolean": pa.bool_(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32())}
        for chunk in chunks(batches, limit=chunk_bytes):
            made = function(chunk.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [chunk.column(c) for c in kept]
                + [x if isinstance(x, pa.Array) else pa.array(x, arrow[t]) for x, t in zip(made, types, strict=True)],
                names=[*kept, *names])

    return df.mapInArrow(run, out)
