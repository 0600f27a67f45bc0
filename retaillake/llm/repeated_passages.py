"""Removing passages that other documents already have, by sliding spans of sentences.

Every sentence starts and ends a span: the shortest run of whole sentences with
:data:`MIN_WORDS` words, at least two sentences unless one is very long. Where a
span occurs a passage occurs, whatever stands around it. A passage can also start and
end within long sentences and hold too few whole ones for a span; these count
together with the words beside them. So of every passage of :data:`PASSAGE_WORDS`
words all whole sentences are found. The first document with a span, by doc_id, keeps
it; elsewhere its sentences are removed, as are later occurrences within one document.

Sentences end at a line end, or at ``.``, ``!`` or ``?`` before white space. Null and
empty texts stay as they are. Null ids come last and are told apart by their texts;
rows alike in id and text are treated alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retaillake.llm.tables import fresh, read, stored
from retaillake.llm.text_batches import chunks, prepare_workers

MIN_WORDS = 16
#: A sentence of so many words is a span by itself.
LONG_SENTENCE = 25
#: In a passage of so many words, a shorter sentence has enough words on one side to make up LONG_SENTENCE.
PASSAGE_WORDS = 2 * LONG_SENTENCE
_END = re.compile(r"[.!?]\s+|\n\s*")


def sentences(text: str) -> list[str]:
    """The sentences of a text, white space behind them included; joined they are the text."""
    ends = [0, *(m.end() for m in _END.finditer(text)), len(text)]
    return [text[a:b] for a, b in pairwise(ends) if a < b]


def enough(words: int, count: int) -> bool:
    """Whether ``count`` sentences with so many words are a span."""
    return words >= (MIN_WORDS if count > 1 else LONG_SENTENCE)


def between_long(sizes: list[int]) -> list[int]:
    """Sentences that a passage of PASSAGE_WORDS can hold without holding a span, by the words of all sentences."""
    found, around = set(), [0, *sizes, 0]
    for first in range(len(sizes)):
        words = 0
        for last in range(first, len(sizes)):
            words += sizes[last]
            if enough(words, last - first + 1):
                break
            if around[first] + words + around[last + 2] >= PASSAGE_WORDS:
                found.update(range(first, last + 1))
    return sorted(found)


def spans(parts: list[str]) -> Iterator[tuple[int, int, int]]:
    """First and last sentence of every span in ``parts``, and a hash of its words.

    Sentences of :func:`between_long` come by themselves, hashed with the words before and with those behind.
    """
    sizes = [len(p.split()) for p in parts]
    found, last, words = set(), -1, 0
    for first in range(len(parts)):
        while last + 1 < len(parts) and (last < first or not enough(words, last - first + 1)):
            last += 1
            words += sizes[last]
        if enough(words, last - first + 1):
            found.add((first, last))
        words -= sizes[first]
    first, words = len(parts), 0
    for last in range(len(parts) - 1, -1, -1):
        while first > 0 and (first > last or not enough(words, last - first + 1)):
            first -= 1
            words += sizes[first]
        if enough(words, last - first + 1):
            found.add((first, last))
        words -= sizes[last]
    for first, last in sorted(found):
        same = " ".join("".join(parts[first:last + 1]).split())
        yield first, last, xxhash.xxh64_intdigest(same) - (1 << 63)
    if short := between_long(sizes):
        every, ends = "".join(parts).split(), [0, *accumulate(sizes)]
        for i in short:
            # The seeds keep the two apart: the same words can be one sentence's before and another's behind.
            for seed, start in (1, ends[i]), (2, ends[i + 1] - LONG_SENTENCE):
                if sizes[i] and 0 <= start <= len(every) - LONG_SENTENCE:
                    same = " ".join(every[start:start + LONG_SENTENCE])
                    yield i, i, xxhash.xxh64_intdigest(same, seed) - (1 << 63)


def _doc_key():
    """The doc_id, or a number beyond all usual ids made from the text."""
    return F.coalesce(F.col("doc_id").cast("long"),
                      F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("text"), 2)).alias("doc")


def find_spans(docs: DataFrame) -> DataFrame:
    """All spans of all documents, once for each document: span and doc."""
    prepare_workers(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            out: tuple[list[int], list[int]] = [], []
            for doc, text in zip(chunk.column("doc").to_pylist(), chunk.column("text").to_pylist(), strict=True):
                for span in {h for _, _, h in spans(sentences(text or ""))}:
                    out[0].append(span)
                    out[1].append(doc)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out], names=["span", "doc"])

    return docs.select(_doc_key(), "text").mapInArrow(run, "span long, doc long")


def cut(text: str | None, known: set[int]) -> tuple[str | None, int, int]:
    """The text without spans that are ``known`` or occurred before, its sentences, and how many went."""
    parts = sentences(text or "")
    gone, seen = set(), set()
    for first, last, span in spans(parts):
        if span in known or span in seen:
            gone.update(range(first, last + 1))
        seen.add(span)
    return ("".join(p for i, p in enumerate(parts) if i not in gone) if gone else text), len(parts), len(gone)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` cut, and the columns sentences and removed_sentences added.

    Spans are gathered once per document, so a passage in most documents is one row
    for each. Only spans that several documents share go back to them.
    """
    found = stored(find_spans(docs), "spans")
    first = (found.groupBy("span").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"))
             .where("first_doc < last_doc").select("span", "first_doc"))
    repeats = (found.join(first, "span").where("doc > first_doc")
               .groupBy(F.col("doc").alias("cut_doc")).agg(F.collect_set("span").alias("cut_spans")))
    doc, cut_doc, cut_spans = fresh(docs, "doc", "cut_doc", "cut_spans")
    marked = docs.withColumn(doc, _doc_key()).join(
        repeats.toDF(cut_doc, cut_spans), F.col(doc) == F.col(cut_doc), "left").drop(doc, cut_doc)
    return _cut_all(marked, cut_spans).select(*docs.columns, *fresh(docs, "sentences", "removed_sentences"))


def _cut_all(marked: DataFrame, cut_spans: str) -> DataFrame:
    names = fresh(marked.drop(cut_spans), "sentences", "removed_sentences")
    schema = marked.drop(cut_spans).schema.add(names[0], "integer").add(names[1], "integer")
    prepare_workers(marked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            done = [cut(t, set(known or ())) for t, known in
                    zip(chunk.column("text").to_pylist(), chunk.column(cut_spans).to_pylist(), strict=True)]
            new = {"text": pa.array([d[0] for d in done], pa.string()),
                   names[0]: pa.array([d[1] for d in done], pa.int32()),
                   names[1]: pa.array([d[2] for d in done], pa.int32())}
            yield pa.RecordBatch.from_arrays(
                [new[c] if c in new else chunk.column(c) for c in schema.names], names=schema.names)

    return marked.mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that a document with a smaller id has."""
    return without_repeats(read(spark, folder, "documents").select("doc_id", "text"))
