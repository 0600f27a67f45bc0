"""Token ids of a corpus in compressed files with random access.

A file holds the ids of its documents one after another, as little-endian
unsigned 32-bit integers, in zstandard frames of equal size. Each frame can be
read alone and ends in a checksum. A list of the documents follows, then a seek
table in the public seekable format, so any zstandard tool can unpack the file and
a reader of some documents unpacks only their frames.

Tasks write files under names of their own and report them; a table of the reported
files is the corpus. Files of tasks that failed are in no table and never read.

Null texts count as empty: they have the end id alone. Documents come in ascending
order of doc_id, null ids first, equal ids by text. An empty table gives no documents.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retaillake.llm.tables import read, stored
from retaillake.llm.text_batches import chunks, prepare_workers
from retaillake.llm.word_cache import WordCache, packed
from retaillake.session import new_work_dir

END_ID = 1
FRAME_BYTES = 1 << 18
#: Magic numbers of zstandard's frames to skip and of its seekable format.
_SKIP, _SEEK_TABLE, _SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("no_id", "u1"), ("n_tokens", "<u8")])
_FRAME = np.dtype([("packed", "<u4"), ("unpacked", "<u4"), ("checksum", "<u4")])


@cache
def _word_ids(path: str) -> WordCache:
    """Ids of words; those in plain letters and signs are put together from the ids of their runs of letters."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    runs_of = re.compile("[a-z]+|[^a-z]+").findall

    def whole(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def fresh_runs(new: list[str]) -> list[bytes]:
        """Plain letters go straight to the model: no rule changes or splits them."""
        letters = [w for w in new if w.isascii() and w.islower() and w.isalpha()]
        others = list(set(new).difference(letters))
        known = {w: packed(t.id for t in tokenizer.model.tokenize(w)) for w in letters}
        known.update(zip(others, map(packed, whole(others)), strict=True))
        return [known[w] for w in new]

    runs = WordCache(fresh_runs)

    def encode(words: list[str]) -> list[bytes]:
        # An apostrophe can belong to the letters behind it, and "<|" can start a special token.
        return runs.ids([runs_of(w.lower()) if w.isascii() and "'" not in w and "<|" not in w else [w]
                         for w in words])

    probe = ["It's", "12", "O'Clock,", "DON'T", "(a.b)!!", "Été́", "x3y", "<|endoftext|>"]
    if [packed(x) for x in whole([" ".join(probe), "\n".join(probe)])] != [b"".join(encode(probe))] * 2:
        raise ValueError(f"{path} doesn't treat words and runs of letters alone")
    return WordCache(encode)


def encode(texts: list[str | None], path: str) -> list[bytes]:
    """Packed ids of each text with the tokenizer in ``path``, which must ignore case and white space."""
    return _word_ids(path).ids([[w for w in (t or "").replace("\n", " ").split(" ") if w] for t in texts])


def _place(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


class _Writer:
    """Writes the ids of documents to a file in frames."""

    def __init__(self, out):
        self.out, self.rest, self.frames, self.documents = out, bytearray(), [], []
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.documents.append((doc_id or 0, doc_id is None, len(ids) // 4))
        self.rest += ids
        while len(self.rest) >= FRAME_BYTES:
            self._frame(bytes(self.rest[:FRAME_BYTES]))
            del self.rest[:FRAME_BYTES]

    def _frame(self, data: bytes) -> None:
        frame = self.packer.compress(data)
        self.out.write(frame)
        self.frames.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        if self.rest:
            self._frame(bytes(self.rest))
        listed = self.packer.compress(np.array(self.documents, _DOCUMENT).tobytes())
        self.out.write(struct.pack("<II", _SKIP, len(listed)) + listed)
        self.frames.append((len(listed) + 8, 0, 0))
        table = np.array(self.frames, _FRAME).tobytes()
        self.out.write(struct.pack("<II", _SEEK_TABLE, len(table) + 9) + table
                       + struct.pack("<IBI", len(self.frames), 0x80, _SEEK_END))


class TokenFile:
    """Reads documents of one file; ``documents`` lists doc_id, no_id and n_tokens in order."""

    def __init__(self, uri: str):
        system, path = _place(uri)
        self.file = system.open_input_file(path)
        size = self.file.size()
        count, flags, magic = struct.unpack("<IBI", self._bytes(size - 9, 9))
        if magic != _SEEK_END or flags != 0x80:
            raise ValueError(f"{uri} has no seek table")
        self.frames = np.frombuffer(self._bytes(size - 9 - count * _FRAME.itemsize, count * _FRAME.itemsize), _FRAME)
        self.at = np.concatenate(([0], np.cumsum(self.frames["packed"], dtype=np.int64)))
        self.starts = np.concatenate(([0], np.cumsum(self.frames["unpacked"], dtype=np.int64)))
        listed = self._bytes(int(self.at[-2]) + 8, int(self.frames["packed"][-1]) - 8)
        self.documents = np.frombuffer(zstandard.decompress(listed), _DOCUMENT)
        self.before = np.concatenate(([0], np.cumsum(self.documents["n_tokens"], dtype=np.int64)))
        self.last = (-1, b"")

    def _bytes(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def _frame(self, i: int) -> bytes:
        if self.last[0] != i:
            data = zstandard.decompress(self._bytes(int(self.at[i]), int(self.frames["packed"][i])))
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.frames["checksum"][i]:
                raise ValueError(f"frame {i} is damaged")
            self.last = i, data
        return self.last[1]

    def ids(self, i: int) -> bytes:
        """The ids of the ``i``-th document; only the frames that hold them are unpacked."""
        start, end = 4 * int(self.before[i]), 4 * int(self.before[i + 1])
        if start == end:
            return b""
        first, last = np.searchsorted(self.starts, [start, end - 1], side="right") - 1
        data = b"".join(self._frame(k) for k in range(first, last + 1))
        return data[start - int(self.starts[first]):end - int(self.starts[first])]


def write_corpus(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Writes the ids of all ``docs`` (doc_id, text) to files in ``folder``.

    Returns one row per file, in the order of the corpus: path, part, n_tokens
    and start, the number of ids in the files before it.
    """
    prepare_workers(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n = TaskContext.get().partitionId(), 0
        uri = f"{folder}/{part:06d}-{uuid.uuid4().hex[:12]}.ids.zst"
        system, path = _place(uri)
        system.create_dir(os.path.dirname(path), recursive=True)
        end = packed([END_ID])
        with system.open_output_stream(path, compression=None) as out:
            writer = _Writer(out)
            for chunk in chunks(batches):
                for doc_id, ids in zip(chunk.column("doc_id").to_pylist(),
                                       encode(chunk.column("text").to_pylist(), tokenizer), strict=True):
                    writer.add(doc_id, ids + end)
                    n += len(ids) // 4 + 1
            writer.close()
        yield pa.RecordBatch.from_pydict({"path": [uri], "part": [part], "n_tokens": [n]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = stored(ordered.mapInArrow(run, "path string, part long, n_tokens long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_corpus(files: DataFrame, checksums: bool = False) -> DataFrame:
    """All documents of the files that :func:`write_corpus` returned: doc_id, start, n_tokens and ids.

    With ``checksums``, the crc32 of the ids (ids_crc32) takes their place.
    """
    prepare_workers(files)

    def some(opened: TokenFile, start: int, rows: range) -> pa.RecordBatch:
        listed = opened.documents[rows.start:rows.stop]
        ids = [opened.ids(i) for i in rows]
        if checksums:
            last = pa.array([zlib.crc32(x) for x in ids], pa.int64())
        else:
            last = pa.ListArray.from_arrays(np.cumsum([0] + [len(x) // 4 for x in ids]).astype(np.int32),
                                            np.frombuffer(b"".join(ids), np.int32))
        return pa.RecordBatch.from_arrays(
            [pa.array(listed["doc_id"], mask=listed["no_id"].astype(bool)),
             pa.array(opened.before[rows.start:rows.stop] + start), pa.array(listed["n_tokens"].astype(np.int64)), last],
            names=["doc_id", "start", "n_tokens", "ids_crc32" if checksums else "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                opened, first = TokenFile(row["path"]), 0
                for i in range(1, len(opened.documents) + 1):
                    if i == len(opened.documents) or opened.before[i] - opened.before[first] > 1 << 20:
                        yield some(opened, row["start"], range(first, i))
                        first = i

    last = "ids_crc32 long" if checksums else "ids array<int>"
    parts = files.sparkSession.sparkContext.defaultParallelism
    return (files.select("path", "start").repartition(max(parts, files.count()), "path")
            .mapInArrow(run, f"doc_id long, start long, n_tokens long, {last}"))


def corpus_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Writes the token ids of all documents to files and reports what the files hold of each."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_corpus(read(spark, folder, "documents"), tokenizer, new_work_dir(spark, "token-corpus"))
    return read_corpus(files, checksums=True)
