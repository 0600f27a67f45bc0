"""SentencePiece models on the tokenizers library.

The model file is a protobuf message. Its pieces, scores and normaliser become a
tokenizers pipeline: the compiled character map, the marker for spaces, a unigram
model or the merges of a BPE model, and bytes for unknown characters. Every
distinct word is also encoded by the sentencepiece library; where the two differ,
the document is marked.

Null texts count as empty and have no ids. Decoding gives back the normalised text.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from retaillake.llm.tables import read
from retaillake.llm.text_batches import with_text_columns
from retaillake.llm.word_cache import WordCache, packed

SPACE = "▁"
#: Kinds of pieces and of models in the file.
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
#: Bytes of words and ids that a worker remembers; two libraries and a model take memory beside them.
MAX_BYTES = 30 << 20
#: New words encoded together: what the libraries return for a word takes far more memory than its ids.
WORDS_AT_ONCE = 4000
#: Bytes of text split into words together; as separate strings, words take some ten times their text's memory.
CHUNK_BYTES = 1 << 20


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of a protobuf message's fields."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(data):
        key = number()
        kind = key & 7
        if kind == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(kind) or number()
        yield key >> 3, data[at:at + size]
        at += size


@dataclass
class PieceModel:
    """What a model file says; fields that it lacks have the format's defaults."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    char_map: bytes = b""
    add_prefix: bool = True
    single_spaces: bool = True


def parse(data: bytes) -> PieceModel:
    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = {1: b"", 2: b"\0\0\0\0", 3: NORMAL} | dict(_fields(value))
            model.pieces.append((piece[1].decode(), struct.unpack("<f", piece[2])[0], piece[3]))
        elif number == 2:
            trained = dict(_fields(value))
            model.kind, model.byte_fallback = trained.get(3, UNIGRAM), bool(trained.get(35, 0))
        elif number == 3:
            spec = dict(_fields(value))
            model.char_map = spec.get(2, b"")
            model.add_prefix, model.single_spaces = bool(spec.get(3, 1)), bool(spec.get(4, 1))
    return model


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """All ways to join two pieces into a third, best piece first."""
    scores = {p: s for p, s, kind in model.pieces if kind in (NORMAL, USER)}
    rank = {p: i for i, (p, _, _) in enumerate(model.pieces)}
    found = [(-score, rank[p[:i]], rank[p[i:]], p[:i], p[i:]) for p, score in scores.items()
             for i in range(1, len(p)) if p[:i] in scores and p[i:] in scores]
    return [(left, right) for *_, left, right in sorted(found)]


def build_tokenizer(model: PieceModel):
    """The tokenizers pipeline of a model, without its normaliser: it takes normalised text."""
    from tokenizers import Tokenizer, models

    unknown = next((i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN), 0)
    if model.kind == UNIGRAM:
        return Tokenizer(models.Unigram([(p, s) for p, s, _ in model.pieces], unknown, model.byte_fallback))
    if model.kind == BPE:
        return Tokenizer(models.BPE({p: i for i, (p, _, _) in enumerate(model.pieces)}, _merges(model),
                                    unk_token=model.pieces[unknown][0], fuse_unk=True,
                                    byte_fallback=model.byte_fallback))
    raise ValueError(f"models of kind {model.kind} are neither unigram nor BPE")


def build_normalizer(model: PieceModel):
    from tokenizers import Regex, normalizers

    steps = [normalizers.Precompiled(model.char_map)] if model.char_map else []
    if model.single_spaces:
        steps += [normalizers.Replace(Regex(" +"), " "), normalizers.Strip()]
    steps += [normalizers.Prepend(" ")] if model.add_prefix else []
    return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])


class PieceCodec:
    """Encodes and decodes texts with one model."""

    def __init__(self, path: str):
        import sentencepiece

        with open(path, "rb") as f:
            data = f.read()
        self.model = parse(data)
        self.tokenizer, self.normalizer = build_tokenizer(self.model), build_normalizer(self.model)
        self.judge = sentencepiece.SentencePieceProcessor(model_proto=data)
        normal = [p for p, _, kind in self.model.pieces if kind in (NORMAL, USER)]
        # No piece holds a space after another character, nor a line end: words can be encoded alone.
        self.by_word = (self.model.byte_fallback and not self.model.char_map and not self.model.single_spaces
                        and not any("\n" in p or SPACE in p.lstrip(SPACE) for p in normal))
        self.words = WordCache(self._encode_new, MAX_BYTES)
        self.odd: set[str] = set()
        self.bytes = [bytes([int(p[3:-1], 16)]) if kind == BYTE else
                      b"" if kind == CONTROL else " ⁇ ".encode() if kind == UNKNOWN else
                      p.replace(SPACE, " ").encode() for p, _, kind in self.model.pieces]

    def _encode_new(self, words: list[str]) -> Iterator[bytes]:
        """Ids of new words, compared with those of the sentencepiece library."""
        if not self.words.known:
            self.odd = set()
        for i in range(0, len(words), WORDS_AT_ONCE):
            yield from self._compared(words[i:i + WORDS_AT_ONCE])

    def _compared(self, words: list[str]) -> Iterator[bytes]:
        marked = [w.replace(" ", SPACE) for w in words]
        made = [e.ids for e in self.tokenizer.encode_batch_fast(marked, add_special_tokens=False)]
        if self.by_word:
            # Behind a line end no prefix is added; the ids of the prefix and the line end go.
            skip = len(self.judge.encode("\n"))
            right = [x[skip:] for x in self.judge.encode(["\n" + w for w in words], num_threads=1)]
        else:
            right = self.judge.encode([w.removeprefix(SPACE).replace(SPACE, " ") for w in words], num_threads=1)
        self.odd |= {w for w, a, b in zip(words, made, right, strict=True) if a != b}
        return map(packed, made)

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[bool]]:
        """Ids of each text, as 32-bit integers, and whether both libraries agree on them."""
        if self.by_word:
            prefix = " " if self.model.add_prefix else ""
            split = re.compile(f"[ {SPACE}]*[^ {SPACE}\n]+|[ {SPACE}]+|\n").findall
            words = [split(prefix + t) if t else [] for t in texts]
        else:
            words = [[self.normalizer.normalize_str(t)] if t else [] for t in texts]
        ids = self.words.ids(words)
        return ids, [not self.odd or self.odd.isdisjoint(w) for w in words]

    def decode(self, ids: bytes) -> str:
        text = b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, np.uint32).tolist())).decode(errors="replace")
        return text[1:] if self.model.add_prefix and text[:1] == " " else text


@cache
def codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def with_pieces(docs: DataFrame, model: str, drop_text: bool = False) -> DataFrame:
    """Adds ids, n_tokens, parity (both libraries agree) and round_trip (decoding gives the text back)."""

    def run(texts: list[str | None]) -> tuple:
        ids, parity = codec(model).encode(texts)
        sizes = [len(x) // 4 for x in ids]
        flat = pa.ListArray.from_arrays(np.cumsum([0, *sizes]).astype(np.int32),
                                        np.frombuffer(b"".join(ids), np.int32))
        back = [codec(model).decode(x) == (t or "") for x, t in zip(ids, texts, strict=True)]
        return flat, sizes, parity, back

    return with_text_columns(docs, run, "ids array<int>, n_tokens int, parity boolean, round_trip boolean", drop_text,
                             CHUNK_BYTES)


def document_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document, decoded again to prove them."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return with_pieces(read(spark, folder, "documents").select("doc_id", "text"), model, drop_text=True)
