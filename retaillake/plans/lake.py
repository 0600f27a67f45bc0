"""The lake on disk: Bronze and Silver datasets partitioned by batch date.

Layout under one root folder::

    bronze/<dataset>/partition_date=YYYY-MM-DD/landing=<folder>/   raw rows, by the folder they landed in
    silver/<dataset>/partition_date=YYYY-MM-DD/                    cleaned rows
    quarantine/dataset=<d>/partition_date=YYYY-MM-DD/              rejected rows with reasons
    _manifest/<dataset>/                                           what was promoted, with its counts
    _landed/<dataset>/                                             landed files that Bronze holds

Promotion rewrites whole partitions only. Dates that are about to change are
first reopened in the manifest, and a date is complete again once its counts
are recorded after its partition is written. A job that stops anywhere thus
leaves open dates, which the next run promotes. A date whose Bronze rows are
all gone is emptied and recorded without rows. One job at a time may write to
a lake.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retaillake.operators.batches import union_batches
from retaillake.operators.dedupe import MOST_HASHES, key_hash
from retaillake.plans import cleaning
from retaillake.schemas import DATASETS, dataset
from retaillake.session import stored
from retaillake.sources.bronze import SOURCE_FILE, dated, path_exists, raw_schema

RawOf = Callable[[str], DataFrame]

# The landing folder that rows came from; null for rows that were appended.
LANDING = "landing"

COUNTS = ("rows_before", "null_key", "invalid", "duplicate", "seen_earlier", "rows_after")

# Runs are numbered in the order of writing. A row that isn't finished reopens its date.
MANIFEST_SCHEMA = T.StructType(
    [T.StructField("dataset", T.StringType()), T.StructField("partition_date", T.DateType()),
     T.StructField("run", T.LongType()), T.StructField("finished", T.BooleanType())]
    + [T.StructField(c, T.LongType()) for c in COUNTS])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("record_key", T.StringType()), T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()), T.StructField("reasons", T.ArrayType(T.StringType())),
    T.StructField("dataset", T.StringType()), T.StructField("partition_date", T.DateType())])

# Tables of the lake take about half the space that they take with Spark's default.
COMPRESSION = "zstd"

# Bronze rows that one promotion step takes, which is the most work that a stop can lose.
ROWS_PER_STEP = 500_000_000


class Lake:
    """Paths of one lake root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def bronze(self, name: str) -> str:
        return f"{self.root}/bronze/{name}"

    def silver(self, name: str) -> str:
        return f"{self.root}/silver/{name}"

    def manifest(self, name: str) -> str:
        return f"{self.root}/_manifest/{name}"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def landed(self, name: str) -> str:
        return f"{self.root}/_landed/{name}"

    def current(self, name: str) -> str:
        return f"{self.root}/current/{name}"


def silver_schema(name: str) -> T.StructType:
    return T.StructType(list(dataset(name).typed.fields) + [T.StructField("partition_date", T.DateType(), True)])


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A partitioned dataset read with its schema; an absent dataset reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def read_silver(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    return read_partitioned(spark, lake.silver(name), silver_schema(name))


def store_schema(name: str) -> T.StructType:
    return T.StructType(list(raw_schema(name).fields) + [
        T.StructField("partition_date", T.DateType(), True), T.StructField(LANDING, T.StringType(), True)])


def read_bronze_store(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """Raw rows of the partitioned Bronze store (declared columns, source_file, partition_date)."""
    return read_partitioned(spark, lake.bronze(name), store_schema(name)).drop(LANDING)


def read_quarantine(spark: SparkSession, lake: Lake) -> DataFrame:
    """Every rejected row with the rules it fails."""
    return read_partitioned(spark, lake.quarantine, QUARANTINE_SCHEMA).select(
        "dataset", "partition_date", "record_key", "created_at", "source_file", "reasons")


def _states(spark: SparkSession, lake: Lake, names: Iterable[str]) -> DataFrame:
    """The newest manifest row of every date that was ever promoted, open dates included."""
    rows = union_batches(*[read_partitioned(spark, lake.manifest(n), MANIFEST_SCHEMA) for n in names])
    latest = rows.groupBy("dataset", "partition_date").agg(F.max(F.struct("run", "finished", *COUNTS)).alias("m"))
    return latest.select("dataset", "partition_date", "m.run", "m.finished", *[f"m.{c}" for c in COUNTS])


def read_audit(spark: SparkSession, lake: Lake, names: Iterable[str] = DATASETS) -> DataFrame:
    """The counts recorded for every complete date with rows: see :func:`retaillake.plans.cleaning.audit_counts`."""
    return _states(spark, lake, names).where("finished and rows_before > 0").drop("run", "finished")


def read_runs(spark: SparkSession, lake: Lake, names: Iterable[str] = DATASETS) -> DataFrame:
    """Silver rows of every date, and the number of the run that promoted it; an open date is an error."""
    states = _states(spark, lake, names)
    whole = F.when(~F.col("finished"), F.raise_error(F.concat(F.lit("not promoted: "), "dataset", F.lit(" "), "partition_date")))
    return states.select("dataset", "partition_date", F.coalesce(whole.cast("long"), "run").alias("run"),
                         F.col("rows_after").alias("rows"))


def read_manifest(spark: SparkSession, lake: Lake, names: Iterable[str] = DATASETS) -> DataFrame:
    """Bronze and Silver rows per dataset and complete date."""
    return read_audit(spark, lake, names).select(
        "dataset", "partition_date", F.col("rows_before").alias("bronze_rows"), F.col("rows_after").alias("silver_rows"))


# Jobs of one process may touch the same manifest from several threads, such as that of orders for both of its parents.
_MANIFESTS: dict[str, threading.RLock] = {}


def _manifest_lock(lake: Lake, name: str) -> threading.RLock:
    return _MANIFESTS.setdefault(lake.manifest(name), threading.RLock())


def _record(spark: SparkSession, lake: Lake, name: str, rows: list[tuple]) -> None:
    with _manifest_lock(lake, name):
        spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(lake.manifest(name))


def reopen(spark: SparkSession, lake: Lake, name: str, start: dt.date | None = None, end: dt.date | None = None) -> int:
    """Marks the complete dates of ``name`` in ``[start, end]`` as open, and returns the number of this run."""
    with _manifest_lock(lake, name):
        known, run = _known(spark, lake, name)
        days = [d for d, r in known.items() if r["finished"] and _within(d, start, end)]
        if days:
            _record(spark, lake, name, [(name, d, run, False, *[None] * len(COUNTS)) for d in days])
        return run


def _known(spark: SparkSession, lake: Lake, name: str) -> tuple[dict[dt.date, Row], int]:
    """The newest manifest row of each date of ``name``, and the number of the next run."""
    known = {r["partition_date"]: r for r in _states(spark, lake, [name]).collect()}
    return known, max((r["run"] for r in known.values()), default=0) + 1


def _within(day: dt.date, start: dt.date | None, end: dt.date | None) -> bool:
    return (start is None or day >= start) and (end is None or day <= end)


def between(rows: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Rows of batch dates in ``[start, end]``; a bound that is None doesn't hold."""
    if start is not None:
        rows = rows.where(F.col("partition_date") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("partition_date") <= F.lit(end))
    return rows


# ---------------------------------------------------------------- Bronze


def append_bronze(raw: DataFrame, lake: Lake, name: str) -> None:
    """Appends raw rows of dated files to the Bronze partitions of their dates.

    Rows are stored unchanged and never deduplicated, so appending the same
    batch twice doubles its rows; stray-file rows are not written. Spark
    balances the files by size as it writes.
    """
    rows = dated(raw).select(*raw_schema(name).fieldNames(), "partition_date", F.lit(None).cast("string").alias(LANDING))
    (rows.hint("rebalance", "partition_date")
     .write.mode("append").partitionBy("partition_date", LANDING).parquet(lake.bronze(name), compression=COMPRESSION))


def store_raw_of(spark: SparkSession, lake: Lake) -> RawOf:
    """Raw rows from the lake's partitioned Bronze store, for promotion jobs.

    Its rows keep their stored ``partition_date``, so promoting one date reads
    only that date's partition.
    """
    return lambda name: read_bronze_store(spark, lake, name)


def bronze_partition_counts(spark: SparkSession, lake: Lake, names: Iterable[str] = DATASETS) -> DataFrame:
    """Rows stored per dataset and partition of the Bronze store."""
    return union_batches(*[
        read_bronze_store(spark, lake, n).groupBy("partition_date").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(n).alias("dataset"), "partition_date", "rows") for n in names])


# ---------------------------------------------------------------- Silver


def _parents(spark: SparkSession, lake: Lake, name: str) -> dict[str, DataFrame]:
    if name != "orders":
        return {}
    return {
        "customers": read_silver(spark, lake, "customers").select("customer_id", "partition_date"),
        "products": read_silver(spark, lake, "products").select("product_id", "partition_date"),
    }


def flagged_range(spark: SparkSession, raw_of: RawOf, lake: Lake, name: str,
                  start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Standardized Bronze rows of dates in ``[start, end]`` with rule flags.

    Orders are checked against the Silver customers and products already in
    the lake, so those must be promoted up to ``end`` first.
    """
    rows = between(dated(raw_of(name)), start, end)
    return cleaning.with_rules(cleaning.standardize(rows, name), name, **_parents(spark, lake, name))


def write_empty(spark: SparkSession, schema: T.StructType, paths: Iterable[str]) -> None:
    """Leaves each partition folder without rows."""
    nothing = spark.createDataFrame([], schema)
    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(lambda path: nothing.write.mode("overwrite").parquet(path), paths))


def _written_days(out: DataFrame, obs: Observation) -> list[dt.date]:
    """The dates of the rows in ``out``, as observed while it was written.

    The observation is missing when it got lost or when adaptive execution
    pruned an empty plan. The dates are then taken from the rows themselves, so
    that a partition with rows is never taken for an empty one.
    """
    try:
        days = obs.get.get("days")
    except Exception:
        days = None
    if days is None:
        days = [r[0] for r in out.select("partition_date").distinct().collect()]
    return list(days)


def _batch_dates(raw: DataFrame) -> DataFrame:
    """The ``partition_date`` of every row of a dated file, from the columns that tell it."""
    return dated(raw.select(*[c for c in (SOURCE_FILE, "partition_date") if c in raw.columns]))


def _steps(counts: dict[dt.date, int], most: int) -> Iterable[list[dt.date]]:
    """Dates in ascending order, in runs of at most ``most`` rows or of one date."""
    step, rows = [], 0
    for day in sorted(counts):
        if step and rows + counts[day] > most:
            yield step
            step, rows = [], 0
        step.append(day)
        rows += counts[day]
    if step:
        yield step


def promote(spark: SparkSession, raw_of: RawOf, lake: Lake, name: str, start: dt.date | None = None,
            end: dt.date | None = None, quarantine: bool = True, rows_per_step: int = ROWS_PER_STEP) -> None:
    """Promotes every batch date of ``name`` in ``[start, end]`` into Silver.

    Only the partitions of dates in the range are replaced (all dates when
    neither bound is given); keys already in Silver on earlier dates are
    skipped. Dates are taken in ascending steps of ``rows_per_step`` Bronze
    rows, each complete before the next one starts. Rejected rows go to the
    quarantine unless that is declined. Silver, quarantine and counts of a step
    are concurrent Spark jobs, each of which reads only the columns it needs.
    Dates without Bronze rows are emptied first.
    """
    by_date = "partition_date" in raw_of(name).columns
    found = between(_batch_dates(raw_of(name)), start, end).groupBy("partition_date").count()
    rows = {r["partition_date"]: r["count"] for r in found.collect()}
    with _manifest_lock(lake, name):
        known, run = _known(spark, lake, name)
        gone = [d for d, r in known.items() if d not in rows and _within(d, start, end) and r["rows_before"] != 0]
        # Dates are on record before their partitions are, so that none is ever overlooked.
        if rows or gone:
            _record(spark, lake, name, [(name, d, run, False, *[None] * len(COUNTS)) for d in [*rows, *gone]])
    if gone:
        _clear_dates(spark, lake, name, gone)
        _record(spark, lake, name, [(name, d, run, True, *[0] * len(COUNTS)) for d in gone])
    for number, days in enumerate(_steps(rows, rows_per_step)):
        checked = flagged_range(spark, raw_of, lake, name, days[0], days[-1])
        earlier = None if start is None and number == 0 else _seen_earlier(
            spark, lake, name, checked, days[0], sum(rows[d] for d in days))
        with ThreadPoolExecutor(max_workers=3) as pool:
            silver = pool.submit(_write_silver, spark, lake, name, checked, days, earlier, by_date)
            rejects = pool.submit(_write_quarantine, spark, lake, name, checked) if quarantine else None
            # One row per date: bounded by the number of days in the step.
            counts = {r["partition_date"]: r for r in
                      cleaning.date_counts(cleaning.key_counts(checked, name)).collect()}
            kept = silver.result()
        if rejects:
            rejects.result()
            _clear_quarantine(spark, lake, name, [d for d in days if not counts[d]["null_key"] + counts[d]["invalid"]])
        _record(spark, lake, name, [
            (name, d, run, True, *[counts[d][c] for c in COUNTS[:4]], counts[d]["survivors"] - kept.get(d, 0), kept.get(d, 0))
            for d in days])


def _clear_dates(spark: SparkSession, lake: Lake, name: str, days: Iterable[dt.date]) -> None:
    """Empties Silver and quarantine of dates that no longer have Bronze rows."""
    folders = [f"{lake.silver(name)}/partition_date={d}" for d in days]
    write_empty(spark, dataset(name).typed, [f for f in folders if path_exists(spark, f)])
    _clear_quarantine(spark, lake, name, days)


def _seen_earlier(spark: SparkSession, lake: Lake, name: str, flagged: DataFrame, day: dt.date, rows: int) -> DataFrame:
    """The keys of ``flagged``, which has ``rows`` rows, that are in Silver before ``day``.

    The hashes of a few days' keys go to the stored keys, so that a day's promotion
    doesn't shuffle the whole history. Few keys are seen again, so these are stored.
    """
    key = dataset(name).key
    stored_keys = read_silver(spark, lake, name).where(F.col("partition_date") < F.lit(day)).select(key)
    new = flagged.where(F.col("_valid"))
    if rows <= MOST_HASHES:
        hashes = new.select(key_hash([key]).alias("_hash"))
        found = stored_keys.join(F.broadcast(hashes), key_hash([key]) == F.col("_hash"), "left_semi")
    else:
        found = stored_keys.join(new.select(key), key, "left_semi")
    seen = stored(found, "seen-earlier")
    return F.broadcast(seen) if seen.count() <= cleaning.MOST_BROADCAST else seen


def _write_silver(spark: SparkSession, lake: Lake, name: str, flagged: DataFrame, days: list[dt.date],
                  earlier: DataFrame | None, by_date: bool) -> dict[dt.date, int]:
    """Replaces the Silver partitions of ``days`` and returns their rows per date.

    Keys of ``earlier`` are left out. Bronze rows that are stored ``by_date`` are
    written where they are read, which gives no more files than Bronze has; others
    are first gathered by date.

    The dates that produced rows are observed during the write itself (one
    bounded set); a date whose rows were all rejected or seen earlier gets an
    empty partition, so no stale rows survive.
    """
    out = cleaning.silver_rows(flagged, name, "partition_date" if by_date else None)
    if earlier is not None:
        out = out.join(earlier, dataset(name).key, "left_anti")
    if not by_date:
        out = out.hint("rebalance", "partition_date")
    seen = Observation(f"promote_{name}_{uuid.uuid4().hex[:8]}")
    observed = out.observe(seen, F.collect_set("partition_date").alias("days"))
    (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("partition_date").parquet(lake.silver(name), compression=COMPRESSION))
    with_rows = sorted(_written_days(out, seen))
    write_empty(spark, dataset(name).typed,
                [f"{lake.silver(name)}/partition_date={d}" for d in days if d not in with_rows])
    if not with_rows:
        return {}
    # Only the folders just written are listed, not all dates of the lake.
    written = spark.read.schema(silver_schema(name)).option("basePath", lake.silver(name)).parquet(
        *[f"{lake.silver(name)}/partition_date={d}" for d in with_rows])
    return {r["partition_date"]: r["count"] for r in written.groupBy("partition_date").count().collect()}


def _quarantine_of(lake: Lake, name: str) -> str:
    return f"{lake.quarantine}/dataset={name}"


def _write_quarantine(spark: SparkSession, lake: Lake, name: str, flagged: DataFrame) -> None:
    """Replaces the quarantine of each date that has rejected rows."""
    (cleaning.rejected(flagged, name).drop("dataset").hint("rebalance", "partition_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("partition_date")
     .parquet(_quarantine_of(lake, name)))


def _clear_quarantine(spark: SparkSession, lake: Lake, name: str, days: Iterable[dt.date]) -> None:
    """Empties the quarantine of dates whose rows are all sound now."""
    folders = [f"{_quarantine_of(lake, name)}/partition_date={d}" for d in days]
    write_empty(spark, T.StructType(QUARANTINE_SCHEMA.fields[:4]), [f for f in folders if path_exists(spark, f)])


# Datasets whose promotion depends on no other; orders wait for customers and products.
INDEPENDENT = ("customers", "products", "payments", "returns")


PARENTS = ("customers", "products")


def promote_many(spark: SparkSession, raw_of: RawOf, lake: Lake,
                 ranges: dict[str, tuple[dt.date | None, dt.date | None]], quarantine: bool = True) -> None:
    """Promotes each named dataset over its own date range, parents before orders.

    Datasets that depend on no other are submitted as concurrent Spark jobs
    from driver threads, so their fixed per-job costs overlap and the
    scheduler fills the cluster with all of their tasks; orders follow once
    customers and products are written. Orders from the first date of their
    parents on are reopened before a parent changes. Bronze is listed once per
    dataset, as it doesn't change meanwhile.
    """
    raw_of = cache(raw_of)
    starts = [ranges[n][0] for n in PARENTS if n in ranges]
    if starts:
        reopen(spark, lake, "orders", None if None in starts else min(starts))
    with ThreadPoolExecutor(max_workers=len(INDEPENDENT)) as pool:
        jobs = {n: pool.submit(promote, spark, raw_of, lake, n, *ranges[n], quarantine) for n in INDEPENDENT if n in ranges}
        for n in PARENTS:
            if n in jobs:
                jobs[n].result()
        if "orders" in ranges:
            promote(spark, raw_of, lake, "orders", *ranges["orders"], quarantine)
        for job in jobs.values():
            job.result()


def rebuild_history(spark: SparkSession, raw_of: RawOf, lake: Lake) -> DataFrame:
    """Rebuilds all Silver partitions of the five datasets from Bronze.

    Dates are promoted in ascending order, customers and products before
    orders. Returns per dataset and date the Bronze and Silver rows.
    """
    promote_many(spark, raw_of, lake, {n: (None, None) for n in DATASETS})
    return read_manifest(spark, lake)


def newest_dates(raw_of: RawOf, names: Iterable[str] = DATASETS) -> dict[str, dt.date]:
    """Newest batch date per dataset; raises naming the first dataset without a dated file."""
    from retaillake.sources.bronze import latest_batch_date

    return {n: latest_batch_date(raw_of(n), n) for n in names}


def promote_newest(spark: SparkSession, raw_of: RawOf, lake: Lake) -> DataFrame:
    """Promotes the newest batch date of each dataset, in dependency order.

    All newest dates are resolved before anything is written, so a dataset
    without a dated file fails the run cleanly. Partitions of other dates
    are left untouched; a rerun rewrites the same partitions.
    """
    latest = newest_dates(raw_of)
    promote_many(spark, raw_of, lake, {n: (d, d) for n, d in latest.items()})
    done = read_manifest(spark, lake)
    wanted = spark.createDataFrame([(n, d) for n, d in latest.items()], "dataset string, partition_date date")
    return done.join(F.broadcast(wanted), ["dataset", "partition_date"])


def first_incomplete_date(spark: SparkSession, raw_of: RawOf, lake: Lake, name: str) -> dt.date | None:
    """The first batch date of ``name`` that is open, or whose Bronze rows are not those that were promoted."""
    rows = _batch_dates(raw_of(name)).groupBy("partition_date").agg(F.count(F.lit(1)).alias("rows"))
    late = rows.join(_states(spark, lake, [name]), "partition_date", "full").where(
        ~F.coalesce("finished", F.lit(False)) | (F.coalesce("rows", F.lit(0)) != F.col("rows_before")))
    return late.agg(F.min("partition_date")).first()[0]


def resume_rebuild(spark: SparkSession, raw_of: RawOf, lake: Lake, names: Iterable[str] = DATASETS) -> DataFrame:
    """Brings Silver up to date: promotes each dataset from its first incomplete date on.

    This continues a stopped rebuild or repromotion and takes in new Bronze
    rows of any date. Complete partitions before that date are not rewritten;
    a partial partition at or after it is replaced. A parent's change reaches
    the orders of its date and later. Ends as a full rebuild would.
    """
    names, raw_of = list(names), cache(raw_of)
    with ThreadPoolExecutor(max_workers=len(DATASETS)) as pool:
        starts = dict(zip(names, pool.map(lambda n: first_incomplete_date(spark, raw_of, lake, n), names), strict=True))
    if "orders" in starts:
        starts["orders"] = min((starts[n] for n in (*PARENTS, "orders") if starts.get(n)), default=None)
    promote_many(spark, raw_of, lake, {n: (s, None) for n, s in starts.items() if s is not None})
    return read_manifest(spark, lake, names)


def repromote_from(spark: SparkSession, raw_of: RawOf, lake: Lake, start: dt.date) -> DataFrame:
    """After late Bronze rows for ``start`` land, repromotes ``start`` and every later date.

    Partitions before ``start`` are not touched, and the result equals a
    fresh rebuild.
    """
    promote_many(spark, raw_of, lake, {n: (start, None) for n in DATASETS})
    return read_manifest(spark, lake)
