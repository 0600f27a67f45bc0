"""Exact search for the highest inner products, with MaxScore.

Vectors are whole numbers, and each dimension is a term with a posting for every
vector. A shard knows the range of each of its terms, which bounds what the term can
add to a score. For each query the terms that matter most are essential: their
postings are traversed for all vectors. The rest together can no longer lift most
vectors into the result, so the other terms are probed only for vectors that still
compete. Shards are searched apart and their best results merged.

Vectors with null or non-finite components, or without an id, take no part. Of rows
with the same id the smallest vector counts. Missing dimensions of shorter vectors
are 0. Ties go to the smaller id. Scores beyond the range of a long are cut to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retaillake.llm.tables import read, stored
from retaillake.llm.text_batches import prepare_workers

#: Components in one shard of vectors and in one block of queries.
SHARD_SIZE, QUERY_SIZE = 1 << 19, 1 << 16
#: Query blocks that meet a shard in one group; more queries make more groups, not longer ones.
GROUP_BLOCKS = 64
#: Cells that the shards are dealt over at least, and the shards of a cell once there are more.
CELLS, CELL_SHARDS = 64, 16
#: Terms probed at a time, and the share of all bounds that essential terms have.
PROBE, ESSENTIAL = 8, 0.6
_LONG = 2 ** 63 - 1


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and vector (components times ``scale``, rounded down when packed) of the vectors that take part."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(sound)
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform("embedding", lambda x: x.cast("double") * scale).alias("vector")))


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors packed into rows of ``size`` components or little more: ids, values and width."""
    prepare_workers(vectors)

    def pack(ids: list[int], rows: list[list[float]]) -> pa.RecordBatch:
        width = max(map(len, rows))
        values = np.zeros((len(rows), width))
        for i, row in enumerate(rows):
            values[i, :len(row)] = row
        return pa.RecordBatch.from_pydict({"ids": [np.array(ids, np.int64).tobytes()],
                                           "vectors": [np.floor(values).tobytes()], "width": [width]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, held = [], [], 0
        for batch in batches:
            for vec_id, row in zip(batch.column("vec_id").to_pylist(), batch.column("vector").to_pylist(), strict=True):
                ids.append(vec_id)
                rows.append(row)
                held += len(row) + 1
                if held >= size:
                    yield pack(ids, rows)
                    ids, rows, held = [], [], 0
        if ids:
            yield pack(ids, rows)

    return vectors.mapInArrow(run, "ids binary, vectors binary, width long")


def best_of_shard(queries: np.ndarray, query_ids: np.ndarray, shard: np.ndarray, ids: np.ndarray,
                  k: int) -> Iterator[tuple[int, int, int]]:
    """The ``k`` best vectors of a shard for each query but itself: query id, vector id, score."""
    width = max(queries.shape[1], shard.shape[1])
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    terms = np.ascontiguousarray(np.pad(shard, ((0, 0), (0, width - shard.shape[1]))).T)
    largest = np.abs(queries).max(initial=0) * np.abs(terms).max(initial=0) * max(width, 1)
    if largest >= 2 ** 52:  # floats would round
        queries, terms = (np.vectorize(int, otypes=[object])(x) for x in (queries, terms))
    low, high = terms.min(1), terms.max(1)
    for query, own in zip(queries, query_ids.tolist(), strict=True):
        bound = np.maximum(query * low, query * high)
        spread = bound - np.minimum(query * low, query * high)
        order = np.argsort(-spread, kind="stable")
        reach = np.cumsum(spread[order])
        essential = int(np.searchsorted(reach.astype(float), ESSENTIAL * float(reach[-1]))) + 1 if width else 0
        rows = np.flatnonzero(ids != own)
        score = (query[order[:essential]] @ terms[order[:essential]])[rows]
        if len(rows) > k:
            # The best so far, scored in full, show what a vector needs at least.
            ahead = rows[np.argpartition(-score.astype(float), k - 1)[:k]]
            needed = (query @ terms[:, ahead]).min()
        else:
            needed = None
        for at in range(essential, width, PROBE):
            if needed is not None:
                alive = score + bound[order[at:]].sum() >= needed
                rows, score = rows[alive], score[alive]
            some = order[at:at + PROBE]
            score = score + query[some] @ terms[np.ix_(some, rows)]
        if len(rows) > k:
            alive = score >= np.sort(score)[-k]
            rows, score = rows[alive], score[alive]
        for i in np.lexsort((ids[rows], -score))[:k]:
            yield own, int(ids[rows[i]]), max(-_LONG - 1, min(_LONG, int(score[i])))


def top_k(queries: DataFrame, vectors: DataFrame, k: int, group_blocks: int = GROUP_BLOCKS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each of ``queries``, except itself.

    Both have vec_id and vector. Returns query_id, rank, vec_id and score; without
    queries or vectors there are no rows. Blocks of queries meet every shard once, a
    bounded number of them together; no shard, block or group grows with the tables.
    Each cell of shards gets a copy of the queries. Copies are shuffled and never broadcast,
    as all of them together are far larger than the small files that they are read from.
    """
    shards = stored(_blocks(vectors, SHARD_SIZE), "vector-shards")
    blocks = stored(_blocks(queries, QUERY_SIZE), "query-blocks").toDF("query_ids", "queries", "query_width")
    count, groups = shards.count(), -(-blocks.count() // group_blocks) or 1
    cells = max(1, min(count, max(CELLS, count // CELL_SHARDS)))
    placed = (shards.withColumn("cell", F.pmod(F.xxhash64("ids"), F.lit(cells)))
              .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    asked = (blocks.withColumn("group", F.pmod(F.xxhash64("query_ids"), F.lit(groups)))
             .withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1)))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                query_ids, ids = np.frombuffer(r["query_ids"], np.int64), np.frombuffer(r["ids"], np.int64)
                queries = np.frombuffer(r["queries"]).reshape(len(query_ids), r["query_width"])
                shard = np.frombuffer(r["vectors"]).reshape(len(ids), r["width"])
                found = list(best_of_shard(queries, query_ids, shard, ids, k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in (zip(*found, strict=True) if found else ([], [], []))],
                    names=["query_id", "vec_id", "score"])

    # Shards stream past the queries of their group, which are the side that a merge join holds.
    found = placed.join(asked.hint("merge"), ["cell", "group"]).drop("cell", "group").mapInArrow(
        run, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = whole_vectors(read(spark, folder, "embeddings"))
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)
