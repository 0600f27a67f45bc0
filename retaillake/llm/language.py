"""Language identification with interpolated Kneser-Ney character models.

Spark counts the character 4-grams of all labelled documents per language, and from
them the shorter n-grams and their contexts. The counts stay in sorted files in the
shared folder. Tasks map these into memory and look up only the n-grams of their
texts, so the models may be larger than memory. A document gets the language with
the lowest cross-entropy per character.

Only letters count, in lower case; whatever lies between two words is one
boundary, and no n-gram reaches over it. The confidence is calibrated on all
labelled documents, as is the cross-entropy beyond which a document is
rejected as unlike all languages. Null texts and texts without letters are
``und`` with confidence 0.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retaillake.llm.tables import read, stored
from retaillake.llm.text_batches import chunks, prepare_workers, with_text_columns
from retaillake.llm.token_files import _place
from retaillake.session import new_work_dir

ORDER = 4
UNKNOWN = "und"
#: How fast confidence may fall with the gap between languages, and the steps in a bit that entropies are counted in.
SHARPNESS, STEPS = tuple(2.0 ** i for i in range(-2, 7)), 1024
#: Probabilities, of characters times languages, that are worked out at a time.
BLOCK_CELLS = 1 << 21
_CHAR = np.uint64(16)
#: What a file has beside each n-gram: a language, its count there, and for contexts the different characters behind.
_ROW = np.dtype([("lang", "<i4"), ("n", "<i8"), ("kinds", "<i8")])


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(1 << 16)])


def gram_keys(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The 4-grams of all texts as 16 bits a character, and where each text's begin (and the last one's end).

    The last character is the one to predict. Letters beyond 16 bits are folded
    into the private range, which has no letters of its own.
    """
    lower = [(t or "").lower() for t in texts]
    code = np.frombuffer("\n".join([*lower, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    far = code >= 1 << 16
    if far.any():
        letter = np.array([chr(c).isalpha() for c in code[far]])
        code = code.copy()
        code[far] = np.where(letter, 0xE000 + code[far] % 6400, 10)
        own = _letters()[code] | (far & (code >= 0xE000))
    else:
        own = _letters()[code]
    char = np.where(own, code, 0).astype(np.uint64)
    key, reach = char.copy(), np.ones(len(char), bool)
    for back in range(1, ORDER):
        before = np.zeros_like(char)
        before[back:] = char[:-back]
        before[~reach] = 0
        reach = before != 0
        key |= before << np.uint64(16 * back)
    events = key != 0
    upto = np.concatenate(([0], np.cumsum(events)))
    ends = np.cumsum([0] + [len(t) + 1 for t in lower])
    return key[events], upto[ends]


@cache
def _mapped(uri: str) -> pa.Buffer:
    """A file's bytes, mapped into memory; of a file in a remote store, a local copy without a name."""
    system, path = _place(uri)
    if isinstance(system, fs.LocalFileSystem):
        with pa.memory_map(path) as file:
            return file.read_buffer()
    with tempfile.NamedTemporaryFile() as own:
        with system.open_input_stream(path, compression=None) as source:
            shutil.copyfileobj(source, own, 1 << 20)
        own.flush()
        with pa.memory_map(own.name) as file:
            return file.read_buffer()


@dataclass
class _Counts:
    """Counts by n-gram and language in sorted files, given as first n-gram and address in ascending order."""

    files: list[tuple[int, str]]

    def find(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places in ``keys`` and the rows found for them, one for each language that has the n-gram."""
        signed = keys.view(np.int64)
        order = np.argsort(signed)
        signed = signed[order]
        cuts = [*np.searchsorted(signed, np.array([first for first, _ in self.files], np.int64)), len(signed)]
        for (_, uri), (a, b) in zip(self.files, pairwise(cuts), strict=True):
            if a < b:
                grams = np.frombuffer(_mapped(f"{uri}.grams"), np.int64)
                start = np.searchsorted(grams, signed[a:b])
                size = np.searchsorted(grams, signed[a:b], side="right") - start
                at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
                yield np.repeat(order[a:b], size), np.frombuffer(_mapped(f"{uri}.rows"), _ROW)[at]


def _suffix(keys: np.ndarray, order: int) -> np.ndarray:
    return keys & np.uint64((1 << 16 * (order - 1)) - 1)


@dataclass
class LanguageModel:
    """Counts of all n-grams and contexts by order from 1, and the discount of each order in each language."""

    languages: list[str]
    grams: list[_Counts]
    contexts: list[_Counts]
    discounts: np.ndarray
    uniform: float
    sharpness: float = 1.0
    limit: float = np.inf

    def _probability(self, keys: np.ndarray, order: int) -> np.ndarray:
        if not order:
            return np.full((len(self.languages), len(keys)), self.uniform)
        discount = self.discounts[order - 1]
        heads, head = np.unique(keys >> _CHAR, return_inverse=True)
        total, less = np.ones((2, len(self.languages), len(heads)))
        for at, rows in self.contexts[order - 1].find(heads):
            total[rows["lang"], at] = rows["n"]
            less[rows["lang"], at] = discount[rows["lang"]] * rows["kinds"] / rows["n"]
        shorter, place = np.unique(_suffix(keys, order), return_inverse=True)
        found = self._probability(shorter, order - 1)[:, place]
        found *= less[:, head]
        for at, rows in self.grams[order - 1].find(keys):
            found[rows["lang"], at] += (rows["n"] - discount[rows["lang"]]) / total[rows["lang"], head[at]]
        return found

    def _log_probability(self, keys: np.ndarray, order: int) -> np.ndarray:
        """log2 of the probability of each key's last character, one row per language."""
        return np.log2(self._probability(keys, order))

    def entropies(self, texts: list[str | None]) -> np.ndarray:
        """Bits per character of each text in each language; infinite without letters."""
        keys, bounds = gram_keys(texts)
        size = np.diff(bounds)
        text = np.repeat(np.arange(len(texts)), size)
        bits = np.zeros((len(self.languages), len(texts)))
        block = max(BLOCK_CELLS // max(len(self.languages), 1), 1)
        for i in range(0, len(keys), block):
            coded = pa.array(keys[i:i + block]).dictionary_encode()
            logs, at = self._log_probability(coded.dictionary.to_numpy(), ORDER), coded.indices.to_numpy()
            first, last = text[i], text[i:i + block][-1]
            for total, log in zip(bits, logs, strict=True):
                total[first:last + 1] -= np.bincount(text[i:i + block] - first, log[at])
        return np.where(size > 0, bits / np.maximum(size, 1), np.inf).T

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Language, confidence, bits per character, and whether the text is unlike all languages."""
        if not self.languages:
            return [UNKNOWN] * len(texts), *np.zeros((2, len(texts))), np.ones(len(texts), bool)
        bits = self.entropies(texts)
        best = bits.argmin(1)
        least = bits[np.arange(len(texts)), best]
        some = np.isfinite(least)
        gap = np.where(some[:, None], bits - np.where(some, least, 0)[:, None], 0)
        confidence = np.where(some, 1 / np.exp2(-self.sharpness * gap).sum(1), 0)
        names = [self.languages[b] if s else UNKNOWN for b, s in zip(best, some, strict=True)]
        return names, confidence, np.where(some, least, 0), ~some | (least > self.limit)


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each 4-gram occurs in the documents (text, lang) of each language: lang, gram, n."""
    prepare_workers(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            texts, languages = chunk.column("text").to_pylist(), np.array(chunk.column("lang").to_pylist())
            for name in sorted(set(languages)):
                keys, _ = gram_keys([texts[i] for i in np.flatnonzero(languages == name)])
                found, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n)],
                    names=["lang", "gram", "n"])

    return (docs.select("text", "lang").mapInArrow(run, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def count_all_orders(grams: DataFrame) -> DataFrame:
    """N-grams of every order and their contexts: place, lang, gram, n and kinds.

    The place of n-grams is their order, that of their contexts :data:`ORDER` more. Below the
    highest order, an n-gram counts once for each different character before it.
    """
    out = []
    for order in range(ORDER, 0, -1):
        heads = grams.groupBy("lang", F.shiftrightunsigned("gram", 16).alias("gram")).agg(
            F.sum("n").alias("n"), F.count("*").alias("kinds"))
        out += [grams.select(F.lit(order).alias("place"), "lang", "gram", "n", F.lit(0).cast("long").alias("kinds")),
                heads.select(F.lit(order + ORDER).alias("place"), "lang", "gram", "n", "kinds")]
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 16 * (order - 1)) - 1).cast("long"))
        grams = grams.groupBy("lang", shorter.alias("gram")).agg(F.count("*").alias("n"))
    return reduce(DataFrame.union, out)


def write_counts(counts: DataFrame, languages: list[str], folder: str) -> list[_Counts]:
    """Writes what :func:`count_all_orders` gives to sorted files in ``folder``; one item for each place."""
    prepare_workers(counts)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            for a, b in pairwise([0, *(np.flatnonzero(np.diff(place)) + 1), len(place)]):
                if a < b:
                    yield int(place[a]), batch.slice(a, b - a)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, same in groupby(parts(batches), lambda x: x[0]):
            uri, first = f"{folder}/{place}-{uuid.uuid4().hex}", None
            system, path = _place(uri)
            system.create_dir(os.path.dirname(path), recursive=True)
            with (system.open_output_stream(f"{path}.grams", compression=None) as grams,
                  system.open_output_stream(f"{path}.rows", compression=None) as rows):
                for _, part in same:
                    keys, row = part.column("gram").to_numpy(), np.empty(part.num_rows, _ROW)
                    first = int(keys[0]) if first is None else first
                    row["lang"] = pc.index_in(part.column("lang"), pa.array(languages, pa.string())).to_numpy()
                    row["n"], row["kinds"] = part.column("n").to_numpy(), part.column("kinds").to_numpy()
                    grams.write(keys.tobytes())
                    rows.write(row.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array([place], pa.int32()), pa.array([first], pa.int64()),
                                              pa.array([uri])], names=["place", "first", "uri"])

    ordered = counts.repartitionByRange("place", "gram").sortWithinPartitions("place", "gram")
    files = ordered.mapInArrow(run, "place int, first long, uri string").collect()
    return [_Counts(sorted((f.first, f.uri) for f in files if f.place == place)) for place in range(1, 2 * ORDER + 1)]


def build_model(grams: DataFrame) -> LanguageModel:
    """Kneser-Ney models from the 4-grams of each language and how often each occurs: lang, gram, n."""
    counts = stored(count_all_orders(stored(grams, "language-grams")), "language-counts")
    rare = counts.where(F.col("place") <= ORDER).groupBy("lang", "place").agg(
        F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).collect()
    names = sorted({r.lang for r in rare})
    discounts = np.full((ORDER, len(names)), 0.5)
    for r in rare:
        if r.once and r.twice:
            discounts[r.place - 1, names.index(r.lang)] = r.once / (r.once + 2 * r.twice)
    alphabet = counts.where("place = 1").select("gram").distinct().count()
    files = write_counts(counts, names, new_work_dir(counts.sparkSession, "language-model"))
    return LanguageModel(names, files[:ORDER], files[ORDER:], discounts, 1 / (alphabet + 1))


def calibrate(model: LanguageModel, docs: DataFrame) -> None:
    """Fits how fast confidence falls with the gap between languages, and the limit of rejection.

    All of ``docs`` (text, lang) count, with their whole texts. Tasks add up the doubt that each sharpness
    leaves and count documents by their entropy, so what is collected doesn't grow with the documents.
    """
    prepare_workers(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = pa.array(shared.value.languages, pa.string())
        for chunk in chunks(batches):
            bits = shared.value.entropies(chunk.column("text").to_pylist())
            own = pc.fill_null(pc.index_in(chunk.column("lang"), languages), -1).to_numpy()
            use = np.isfinite(bits).all(1) & (own >= 0)
            right = bits[use, own[use]]
            gap = bits[use] - right[:, None]
            doubt = [np.logaddexp2.reduce(-sharpness * gap, axis=1).sum() for sharpness in SHARPNESS]
            step, n = np.unique(np.ceil(right * STEPS).astype(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(["doubt"] * len(doubt) + ["entropy"] * len(n)), pa.array([*range(len(doubt)), *step.tolist()], pa.int64()),
                 pa.array([*doubt, *n], pa.float64())], names=["kind", "place", "amount"])

    found = (docs.select("text", "lang").mapInArrow(run, "kind string, place long, amount double")
             .groupBy("kind", "place").agg(F.sum("amount").alias("amount")).collect())
    steps = sorted((r.place, r.amount) for r in found if r.kind == "entropy")
    if not steps:
        return
    model.sharpness = SHARPNESS[min((r.amount, r.place) for r in found if r.kind == "doubt")[1]]
    upto = np.cumsum([n for _, n in steps])
    model.limit = steps[int(np.searchsorted(upto, 0.995 * upto[-1]))][0] / STEPS * 1.25


def learn(docs: DataFrame) -> LanguageModel:
    """Language models from all documents (text, lang) with a language."""
    labelled = docs.where("lang is not null and text is not null")
    model = build_model(count_grams(labelled))
    if model.languages:
        calibrate(model, labelled)
    return model


def with_language(docs: DataFrame, model: LanguageModel, drop_text: bool = False) -> DataFrame:
    """Adds lang_pred, score (confidence), entropy (bits per character) and rejected to ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, lambda texts: shared.value.identify(texts),
                             "lang_pred string, score double, entropy double, rejected boolean", drop_text)


def held_out(doc_id: Column) -> Column:
    """Documents whose language the models never see: a quarter, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its most likely language, learned from three quarters of them."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    return with_language(docs.drop("lang"), model, drop_text=True).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "entropy", "rejected")
