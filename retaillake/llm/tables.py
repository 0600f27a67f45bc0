"""Reading corpus tables, storing intermediate ones, and column names that cannot clash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retaillake.session import new_work_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` under the shared checkpoint folder and reads it back.

    Later jobs then start from files every executor can reach, so a lost
    executor costs its running tasks and not the work before them.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores in front as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        taken.add(name.lower())
        out.append(name)
    return out
