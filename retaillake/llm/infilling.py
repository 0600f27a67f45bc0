"""Fill-in-the-middle training texts: a part of the text moves to the end, behind markers.

A text is a row of units: each word with the white space before it, and white
space at the very end. Two cuts between units part it into prefix, middle and
suffix. The units are kept in an indexable skip list whose lanes carry the width
of every link twice, in units and in code points, so that going down by widths
turns the rank of a cut into the exact place to slice the text.

Null and empty texts stay as they are, and so do texts that hold a marker
already. The draws depend on the document's id alone: repeated rows come out
alike, and rows without an id share their draws. An empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from retaillake.llm.tables import fresh, read
from retaillake.llm.text_batches import chunks, prepare_workers

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKER = re.compile("<[PSM]>")
#: Links of a lane that one link of the lane above spans.
SPAN = 16


class UnitList:
    """The units of a text in a skip list that finds the code point at which a unit starts."""

    def __init__(self, text: str):
        ends = np.fromiter((m.end() for m in UNIT.finditer(text)), np.int64)
        units, points = np.ones_like(ends), np.diff(ends, prepend=0)
        self.size = len(ends)
        self.lanes = [(units, points)]
        while len(units) > SPAN:
            starts = np.arange(0, len(units), SPAN)
            units, points = np.add.reduceat(units, starts), np.add.reduceat(points, starts)
            self.lanes.append((units, points))

    def place(self, rank: int) -> int:
        """Code points before the unit of that rank; of the whole text for the rank after the last."""
        link = passed = place = 0
        for units, points in reversed(self.lanes):
            link *= SPAN
            while link < len(units) and passed + units[link] <= rank:
                passed += int(units[link])
                place += int(points[link])
                link += 1
        return place


def draws(doc_id: int | None, seed: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def rearrange(text: str | None, doc_id: int | None, rate: int = 50, suffix_first: int = 80,
              seed: int = 42) -> tuple[str | None, int, str, int | None, int | None]:
    """The new text, its number of units, its form, and the code points of prefix and middle."""
    if not text:
        return text, 0, "plain", None, None
    units = UnitList(text)
    one, other, change, order = draws(doc_id, seed)
    if change % 100 >= rate or MARKER.search(text):
        return text, units.size, "plain", None, None
    a, b = (units.place(rank) for rank in sorted((one % (units.size + 1), other % (units.size + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first:
        return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", units.size, "spm", a, b - a
    return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", units.size, "psm", a, b - a


def with_gaps(docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Rearranges ``rate`` percent of the texts, ``suffix_first`` percent of these with the suffix in front.

    Adds units (their number), form (plain, psm or spm), prefix_chars and middle_chars
    (code points, null if plain), with underscores in front where a name is taken.
    """
    prepare_workers(docs)
    new = StructType.fromDDL("units long, form string, prefix_chars long, middle_chars long")
    new = StructType([StructField(n, f.dataType) for n, f in zip(fresh(docs, *new.names), new.fields, strict=True)])
    columns, added_names = docs.columns, new.fieldNames()
    types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            rows = [rearrange(t, i, rate, suffix_first, seed)
                    for t, i in zip(chunk.column("text").to_pylist(), chunk.column("doc_id").to_pylist(), strict=True)]
            text, *added = (pa.array([r[i] for r in rows], t) for i, t in enumerate(types))
            yield pa.RecordBatch.from_arrays(
                [text if c == "text" else chunk.column(c) for c in columns] + added, names=columns + added_names)

    return docs.mapInArrow(run, StructType(docs.schema.fields + new.fields))


def restored(text: Column, form: Column) -> Column:
    """The text as it was before :func:`with_gaps`."""
    parts = F.split(text, MARKER.pattern, -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(text))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's form and cuts, with digests of the new text and of the text restored from it."""
    docs = read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return with_gaps(docs).select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
