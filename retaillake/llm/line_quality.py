"""Document quality from its lines: a linear-chain conditional random field.

The field labels every line good or bad from features of the line and its two
neighbours, and from the labels beside it. The lines' probabilities, weighted by
length, give the bad share of a document, which a logistic curve turns into the
probability that the document is good.

Only documents are labelled, so lines start with the label of their document;
lines of bad documents that look good are then relabelled and the field is
fitted again. The fit runs on a bounded sample of labelled documents, scoring on
every whole text. Null and empty texts are one empty line.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retaillake.llm.tables import read
from retaillake.llm.text_batches import with_text_columns

#: Labelled documents that the fit uses at most, and the bytes and lines each may have.
SAMPLE_DOCS, SAMPLE_BYTES, SAMPLE_LINES = 4000, 200_000, 1000

_UPPER, _DIGIT, _STOP, _SYMBOL, _SPACE = 1, 2, 3, 4, 5
_CLASS = np.zeros(256, np.uint8)
_CLASS[33:127] = _SYMBOL
_CLASS[[ord(c) for c in ".,;:'-?"]] = _STOP
_CLASS[ord("0"):ord("9") + 1] = _DIGIT
_CLASS[ord("A"):ord("Z") + 1] = _UPPER
_CLASS[ord("a"):ord("z") + 1] = 0
_CLASS[[9, 11, 12, 13, 32]] = _SPACE


@dataclass
class Lines:
    """Features of the lines of some documents, in order; ``starts`` has each document's first line."""

    features: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray


def line_features(texts: list[str | None]) -> Lines:
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    joined = b"\n".join(raw) + b"\n"
    data = np.frombuffer(joined, np.uint8)
    ends = np.flatnonzero(data == 10)
    begins = np.concatenate(([0], ends[:-1] + 1))
    length = ends - begins
    starts = np.cumsum([0] + [t.count(b"\n") + 1 for t in raw[:-1]])
    kind = _CLASS[data]
    # In UTF-8, capital letters with accents are the byte C3 and one below 9F.
    kind[1:][(data[:-1] == 0xC3) & (data[1:] < 0x9F)] = _UPPER

    def count(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, begins, dtype=np.int64)

    doubled = np.zeros(len(data), bool)
    doubled[1:] = (data[1:] == data[:-1]) & (kind[1:] == _SYMBOL)
    words = np.empty((len(ends), 2))
    seen: set[bytes] = set()
    again = np.zeros(len(ends))
    first = set(starts.tolist())
    for i, line in enumerate(joined.split(b"\n")[:-1]):
        if i in first:
            seen = set()
        w = line.split()
        words[i] = len(w), len(set(w))
        if w:
            again[i] = line in seen
            seen.add(line)
    size = np.maximum(length, 1)
    letters = size - count(kind == _SPACE)
    own = np.column_stack([
        np.log1p(length), count(kind == _UPPER) / size, count(kind == _DIGIT) / size, count(kind == _STOP) / size,
        count(kind == _SYMBOL) / size, count(doubled) / size, np.log((words[:, 0] + 1) / (words[:, 1] + 1)),
        np.log1p(letters / np.maximum(words[:, 0], 1)), np.log1p(words[:, 0]), again, length == 0,
        kind[np.maximum(ends - 1, begins)] == _STOP,
    ]).astype(np.float32)
    before, after = np.vstack([own[:1] * 0, own[:-1]]), np.vstack([own[1:], own[:1] * 0])
    last = np.append(starts[1:], len(ends)) - 1
    before[starts], after[last] = 0, 0
    edges = np.zeros((len(ends), 2), np.float32)
    edges[starts, 0], edges[last, 1] = 1, 1
    return Lines(np.hstack([own, before, after, edges]), length + 1.0, starts)


class _Steps:
    """Rows of the first lines of all documents, of the second lines, and so on."""

    def __init__(self, starts: np.ndarray, lines: int):
        sizes = np.diff(np.append(starts, lines))
        order = np.argsort(-sizes, kind="stable")
        self.starts, sizes = starts[order], sizes[order]
        self.counts = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")

    def __iter__(self):
        return (self.starts[:n] + t for t, n in enumerate(self.counts))

    def __reversed__(self):
        return (self.starts[:n] + t for t, n in reversed(list(enumerate(self.counts))))


def _through(odds: np.ndarray, stay_good: float, to_bad: float, to_good: float, stay_bad: float) -> np.ndarray:
    """Log odds of bad after a transition, from those before it."""
    return np.logaddexp(to_bad, odds + stay_bad) - np.logaddexp(stay_good, odds + to_good)


def forward_backward(unary: np.ndarray, move: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of bad that each line gets from the lines up to it and from those after it.

    ``unary`` has the lines' own log odds; ``move[a, b]`` scores label b after a (0 good, 1 bad).
    Their sum is the log odds of the marginal probability.
    """
    steps, ahead, back = _Steps(starts, len(unary)), unary.copy(), np.zeros_like(unary)
    for rows in steps:
        if rows[0] != steps.starts[0]:
            ahead[rows] += _through(ahead[rows - 1], move[0, 0], move[0, 1], move[1, 0], move[1, 1])
    for rows in reversed(steps):
        if rows[0] != steps.starts[0]:
            back[rows - 1] = _through(unary[rows] + back[rows], move[0, 0], move[1, 0], move[0, 1], move[1, 1])
    return ahead, back


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


class _Adam:
    """Gradient ascent with a step size of its own for each parameter."""

    def __init__(self, size: int, rate: float):
        self.mean, self.square, self.rate, self.t = np.zeros(size), np.zeros(size), rate, 0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self.t += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient ** 2 - self.square)
        return (self.rate * self.mean / (1 - 0.9 ** self.t)
                / (np.sqrt(self.square / (1 - 0.99 ** self.t)) + 1e-8))


@dataclass
class LineField:
    """A fitted field and the curve from bad share to document score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    move: np.ndarray
    curve: np.ndarray

    def bad_lines(self, lines: Lines) -> np.ndarray:
        """The probability of each line to be bad."""
        unary = ((lines.features - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1]
        ahead, back = forward_backward(unary, self.move, lines.starts)
        return _sigmoid(ahead + back)

    def _totals(self, lines: Lines) -> np.ndarray:
        bad = np.add.reduceat(self.bad_lines(lines) * lines.lengths, lines.starts)
        share = bad / np.add.reduceat(lines.lengths, lines.starts)
        return np.column_stack([np.log(share + 1e-3), np.log1p(bad), np.ones(len(bad))])

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability of each text to be good."""
        return _sigmoid(self._totals(line_features(texts)) @ self.curve) if texts else np.zeros(0)


def fit(lines: Lines, good: np.ndarray, rounds: int = 3, steps: int = 80) -> LineField:
    """Fits the field to documents labelled ``good`` (1) or not (0)."""
    sizes = np.diff(np.append(lines.starts, len(lines.lengths)))
    doc = np.repeat(np.arange(len(sizes)), sizes)
    mean, scale = lines.features.mean(0), lines.features.std(0) + 1e-3
    x = np.hstack([(lines.features - mean) / scale, np.ones((len(doc), 1))])
    bad_doc = 1.0 - good[doc]
    label = bad_doc.copy()
    follows = np.flatnonzero(doc[1:] == doc[:-1]) + 1
    model = LineField(mean, scale, np.zeros(x.shape[1]), np.zeros((2, 2)), np.zeros(3))
    for _ in range(rounds):
        up = _Adam(x.shape[1] + 4, 0.1)
        seen = np.bincount((2 * label[follows - 1] + label[follows]).astype(int), minlength=4)
        for _ in range(steps):
            unary = x @ model.weights
            ahead, back = forward_backward(unary, model.move, lines.starts)
            gain = x.T @ (label - _sigmoid(ahead + back)) - 0.1 * model.weights
            left, right = ahead[follows - 1], (unary + back)[follows]
            pairs = np.stack([0 * left, right, left, left + right]) + model.move.reshape(4, 1)
            pairs = np.exp(pairs - pairs.max(0))
            gain_move = seen - (pairs / pairs.sum(0)).sum(1) - 0.1 * model.move.ravel()
            change = up.step(np.append(gain, gain_move) / len(doc))
            model.weights = model.weights + change[:-4]
            model.move = model.move + change[-4:].reshape(2, 2)
        # Lines of bad documents that look good are good, but for the worst line of each.
        bad = model.bad_lines(lines)
        worst = np.maximum.reduceat(bad, lines.starts)[doc] if len(doc) else bad
        label = bad_doc * ((bad >= 0.5) | (bad == worst))
    totals, up = model._totals(lines), _Adam(3, 0.1)
    for _ in range(600):
        model.curve = model.curve + up.step(totals.T @ (good - _sigmoid(totals @ model.curve)) / len(good))
    return model


def learn(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fits the field to a sample of the documents that ``labels`` (doc_id, quality) names.

    The sample has the :data:`SAMPLE_DOCS` labels with the smallest hashes. Without
    any label of both kinds, every document scores as the one kind there is.
    """
    sample = (labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(SAMPLE_DOCS))
    text = F.coalesce("text", F.lit(""))
    chosen = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
              .where((F.octet_length(text) <= SAMPLE_BYTES)
                     & (F.length(text) - F.length(F.translate(text, "\n", "")) < SAMPLE_LINES))
              .select("doc_id", "quality", "text"))

    def pack(texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        lines = line_features(texts)
        ends = np.append(lines.starts[1:], len(lines.lengths))
        parts = list(zip(lines.starts, ends, strict=True))
        return ([lines.features[a:b].tobytes() for a, b in parts], [lines.lengths[a:b].tobytes() for a, b in parts])

    rows = with_text_columns(chosen, pack, "features binary, lengths binary", drop_text=True).collect()
    rows.sort(key=lambda r: (r.doc_id, r.quality, r.features))
    if len({r.quality for r in rows}) < 2:
        width = line_features([""]).features.shape[1]
        only = rows[0].quality if rows else 1
        return LineField(np.zeros(width), np.ones(width), np.zeros(width + 1), np.zeros((2, 2)),
                         np.array([0.0, 0.0, 4.0 if only else -4.0]))
    lengths = [np.frombuffer(r.lengths) for r in rows]
    features = np.concatenate([np.frombuffer(r.features, np.float32).reshape(len(n), -1)
                               for r, n in zip(rows, lengths, strict=True)])
    starts = np.cumsum([0] + [len(n) for n in lengths[:-1]])
    return fit(Lines(features, np.concatenate(lengths), starts), np.array([r.quality for r in rows], float))


def with_quality(docs: DataFrame, model: LineField, drop_text: bool = False) -> DataFrame:
    """Adds ``score``, the probability of each document to be good."""
    return with_text_columns(docs, lambda texts: [model.scores(texts)], "score double", drop_text)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels the fit never sees: a third, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality score, learned from the labels of two thirds of them."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = learn(docs, read(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    return with_quality(docs, model, drop_text=True).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
