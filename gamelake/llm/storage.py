"""Files and staged tables in the folder all executors share."""

from __future__ import annotations

import os

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamelake.session import work_dir


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """The Arrow file system and path of a URI (local, HDFS or object store)."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), os.path.abspath(uri)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Cuts the lineage, so that what follows never repeats the work, and
    survives lost executors, as the files belong to no executor.
    """
    path = work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def packed(docs: DataFrame, *keys: str) -> DataFrame:
    """The given columns, and all others within one struct ``rest``, so that
    none of them clashes with what an operator adds."""
    others = [F.col(_quoted(c)) for c in docs.columns if c not in keys]
    return docs.select(*keys, F.struct(*others or [F.lit(None).alias("none")]).alias("rest"))


def unpacked(docs: DataFrame, columns: list[str], **new: Column) -> DataFrame:
    """Columns of documents that ``packed`` took apart, in order; ``new`` ones replace their namesakes."""
    inside = docs.schema["rest"].dataType.names
    return docs.select(*(new[c].alias(c) if c in new else F.col(f"rest.{_quoted(c)}") if c in inside else F.col(c) for c in columns))


def numbered(df: DataFrame, key: str, name: str) -> DataFrame:
    """Number the rows of every ``key`` from 0 without gaps.

    Rows are counted per key and input partition first; a partition then
    numbers its own rows from where the earlier ones stop.  So even a key that
    holds most rows is numbered by many tasks.  ``df`` is staged first, as its
    rows must stay where they are between the two passes.
    """
    rows = staged(df.withColumn("_part", F.spark_partition_id())
                  .withColumn("_at", F.monotonically_increasing_id()), "numbered")
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(key, "_part").agg(F.count("*").alias("_n"))
              .select(F.col(key).alias("_key"), F.col("_part").alias("_p"),
                      F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(key, "_part").orderBy("_at")
    return (rows.withColumn("_row", F.row_number().over(within) - 1)
            .join(starts, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_p")))
            .withColumn(name, F.col("_start") + F.col("_row"))
            .drop("_part", "_at", "_row", "_key", "_p", "_start"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
