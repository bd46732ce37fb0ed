"""Audits of the event topic itself: offsets, copies, producer retries, late
records and bounded replays.  None of them parses values.

Comparing a record with the one before it in its partition would naively be
a window over a whole topic partition, i.e. one task per topic partition
however large it grows.  Instead offsets are cut into fixed-size buckets:
the window runs per (topic, partition, bucket), and the first record of each
bucket is finished from a per-bucket summary table (one row per bucket) that
carries the bucket's last record or running maximum forward.  The result is
exact, and no task sees more than one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from gamelake.operators import sequence

POSITION = ["topic", "partition", "offset"]
PART = ["topic", "partition"]
DEFAULT_BUCKET = 1 << 20


def _bucket(bucket_size: int) -> Column:
    return F.floor(F.col("offset") / F.lit(bucket_size)).cast("bigint")


def distinct_log(log: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies are identical rows."""
    return log.distinct()


def offset_ranges(log: DataFrame) -> DataFrame:
    """Per (topic, partition): first and last offset, distinct records,
    missing offsets inside the span and repeated copies."""
    per_offset = log.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_offset.groupBy(*PART)
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count(F.lit(1)).alias("records"), F.sum(F.col("_copies") - 1).cast("bigint").alias("repeated"))
            .select(*PART, "first_offset", "last_offset", "records",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
                    "repeated"))


def duplicate_records(log: DataFrame) -> DataFrame:
    """(topic, partition, offset, copies) for records held by several rows."""
    return (log.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def with_previous(records: DataFrame, columns: list[str], bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Distinct records with ``prior_offset`` and ``prior_<c>`` for each of
    ``columns``: the values of the record at the next lower offset present
    in the same (topic, partition)."""
    rows = records.select(*POSITION, *columns)
    return sequence.neighbour(rows, PART, "offset", columns, "prior_", "previous", bucket_size)


def retry_duplicates(log: DataFrame, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Records whose non-null value and key equal those of the record at the
    next lower offset present: (topic, partition, offset, prior_offset)."""
    paired = with_previous(distinct_log(log.select(*POSITION, "key", "value")), ["key", "value"], bucket_size)
    same = (F.col("value").isNotNull() & (F.col("value") == F.col("prior_value"))
            & F.col("key").eqNullSafe(F.col("prior_key")))
    return paired.filter(F.col("prior_offset").isNotNull() & same).select(*POSITION, "prior_offset")


def late_records(log: DataFrame, lag_us: int = 600_000_000, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Records whose timestamp is more than ``lag_us`` microseconds behind
    the largest timestamp at lower offsets of the same (topic, partition):
    (topic, partition, offset, timestamp, behind_us)."""
    rows = (distinct_log(log.select(*POSITION, "timestamp"))
            .withColumn("_bucket", _bucket(bucket_size))
            .withColumn("_us", F.unix_micros("timestamp")))
    in_bucket = (Window.partitionBy(*PART, "_bucket").orderBy("offset")
                 .rowsBetween(Window.unboundedPreceding, -1))
    local = rows.withColumn("_local_max", F.max("_us").over(in_bucket))
    bucket_max = rows.groupBy(*PART, "_bucket").agg(F.max("_us").alias("_bmax"))
    before = (Window.partitionBy(*PART).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = bucket_max.select(*PART, "_bucket", F.max("_bmax").over(before).alias("_carry"))
    joined = local.join(carried, [*PART, "_bucket"], "left")
    prior_max = F.greatest(F.col("_local_max"), F.col("_carry"))
    return (joined.withColumn("_prior", prior_max)
            .filter(F.col("_prior").isNotNull() & (F.col("_prior") - F.col("_us") > F.lit(lag_us)))
            .select(*POSITION, "timestamp", (F.col("_prior") - F.col("_us")).alias("behind_us")))


def in_range(log: DataFrame, ranges: dict[tuple[str, int], tuple[int | None, int | None]]) -> DataFrame:
    """Records inside per-partition offset ranges, copies included.

    ``ranges`` maps (topic, partition) to (start inclusive, end exclusive);
    None on either side means open.  Partitions not named are read whole.
    The range predicates are plain comparisons, so they reach the Parquet
    scan (or the Kafka source's offset options when reading a live topic).
    """
    named = F.lit(False)
    keep = F.lit(False)
    for (topic, partition), (start, end) in ranges.items():
        here = (F.col("topic") == topic) & (F.col("partition") == partition)
        named = named | here
        cond = here
        if start is not None:
            cond = cond & (F.col("offset") >= start)
        if end is not None:
            cond = cond & (F.col("offset") < end)
        keep = keep | cond
    return log.filter(keep | ~named)


def replay_range(log: DataFrame, ranges: dict[tuple[str, int], tuple[int | None, int | None]] | None = None) -> DataFrame:
    """Records inside per-partition offset ranges (see :func:`in_range`), copies once."""
    selected = in_range(log, ranges or {})
    return distinct_log(selected.select("key", "value", *POSITION, "timestamp", "timestampType"))


# Reference SQL (DuckDB dialect, tables as views under their own names) that
# states what the audits above return; the tests compare the two.

OFFSET_RANGES_SQL = """
WITH per_offset AS (
  SELECT topic, "partition", "offset", count(*) AS copies FROM event_log GROUP BY ALL)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS records, max("offset") - min("offset") + 1 - count(*) AS missing,
       CAST(sum(copies - 1) AS BIGINT) AS repeated
FROM per_offset GROUP BY topic, "partition"
"""

DUPLICATE_RECORDS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM event_log GROUP BY ALL HAVING count(*) > 1
"""

RETRY_DUPLICATES_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM event_log),
p AS (
  SELECT *, lag("offset") OVER w AS prior_offset, lag(value) OVER w AS prior_value,
         lag(key) OVER w AS prior_key
  FROM r WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset"))
SELECT topic, "partition", "offset", prior_offset FROM p
WHERE prior_offset IS NOT NULL AND value IS NOT NULL AND value = prior_value
  AND key IS NOT DISTINCT FROM prior_key
"""

LATE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM event_log),
m AS (
  SELECT *, max(epoch_us("timestamp")) OVER (
           PARTITION BY topic, "partition" ORDER BY "offset"
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_us
  FROM r)
SELECT topic, "partition", "offset", "timestamp", prior_us - epoch_us("timestamp") AS behind_us
FROM m WHERE prior_us - epoch_us("timestamp") > 600000000
"""

REPLAY_ALL_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM event_log
"""
