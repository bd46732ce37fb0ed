"""Order-dependent lookups over long keyed sequences, without sending a whole
key to one task.

A window ``partitionBy(key).orderBy(order)`` puts every row of a key into a
single task, so one player (or one topic partition) holding a third of the
data becomes the job's long pole.  These helpers cut each key's sequence into
buckets of consecutive ``order`` values and run the window per (key, bucket).
The first rows of a bucket are then completed from a summary table with one
row per (key, bucket), which carries the needed value across buckets with a
window over buckets only.  Results are exact for any bucket width.

The width is derived from the data (a one-row aggregate read eagerly) so
that a bucket holds about ``rows_per_bucket`` rows of the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

DEFAULT_ROWS_PER_BUCKET = 1 << 20


def bucket_width(rows: DataFrame, order: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> int:
    """A bucket width in ``order`` units giving about ``rows_per_bucket`` rows
    per bucket of the whole table, if ``order`` is spread evenly."""
    return split_width(rows, order, rows_per_bucket, always=True)


def split_width(rows: DataFrame, order: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                always: bool = False) -> int | None:
    """The bucket width, or None where all rows fit in one bucket, so that no
    key needs splitting (unless a width is wanted ``always``)."""
    stats = rows.agg(F.min(order).alias("lo"), F.max(order).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if stats.n <= rows_per_bucket and not always:
        return None
    if stats.lo is None:
        return 1
    span = int(stats.hi) - int(stats.lo) + 1
    buckets = max(1, -(-stats.n // rows_per_bucket))
    return max(1, -(-span // buckets))


def _bucket(order: str, width: int) -> Column:
    return F.floor(F.col(order) / F.lit(width)).cast("bigint")


def running(rows: DataFrame, keys: list[str], order: str, values: dict[str, Column], width: int,
            aggregate=F.sum) -> DataFrame:
    """Adds each of ``values`` summed (or otherwise aggregated by ``F.max`` or
    ``F.min``) over the rows of the same keys with a smaller ``order``; NULL
    where there is none."""
    b = rows.withColumns({**values, "_b": _bucket(order, width)})
    in_bucket = Window.partitionBy(*keys, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = b.groupBy(*keys, "_b").agg(*[aggregate(v).alias(v) for v in values])
    carried = summary.select(*keys, "_b", *[aggregate(v).over(earlier).alias(f"_carry{v}") for v in values])
    joined = b.withColumns({v: aggregate(v).over(in_bucket) for v in values}).join(carried, [*keys, "_b"], "left")
    # aggregate() of the two parts; greatest() and least() pass over NULL by themselves.
    both = {F.max: F.greatest, F.min: F.least}.get(
        aggregate, lambda a, b: F.coalesce(F.col(a) + F.col(b), a, b))
    return joined.withColumns({v: both(v, f"_carry{v}") for v in values}).drop("_b", *[f"_carry{v}" for v in values])


def last_before(rows: DataFrame, keys: list[str], order: str, value: str, out: str,
                width: int | None = None) -> DataFrame:
    """Adds ``out``: the last non-null ``value`` among rows of the same keys
    with a smaller ``order`` (NULL if none)."""
    width = width or bucket_width(rows, order)
    b = rows.withColumn("_b", _bucket(order, width))
    in_bucket = Window.partitionBy(*keys, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("_local", F.last(value, ignorenulls=True).over(in_bucket))
    summary = (b.groupBy(*keys, "_b")
               .agg(F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order))).alias("_last")))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, "_b", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    return (local.join(carried, [*keys, "_b"], "left")
            .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
            .drop("_b", "_local", "_carry"))


def neighbour(rows: DataFrame, keys: list[str], order: str, columns: list[str], prefix: str,
              direction: str = "previous", width: int | None = None) -> DataFrame:
    """Adds ``<prefix><order>`` and ``<prefix><c>`` for each of ``columns``:
    the values of the adjacent row of the same keys, the one just before
    (``previous``) or just after (``next``) in ``order``; NULL at the ends."""
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    width = width or bucket_width(rows, order)
    b = rows.withColumn("_b", _bucket(order, width))
    shift = F.lag if direction == "previous" else F.lead
    in_bucket = Window.partitionBy(*keys, "_b").orderBy(order)
    names = [order, *columns]
    local = b.select("*", *[shift(c).over(in_bucket).alias(prefix + c) for c in names])
    edge = F.max_by if direction == "previous" else F.min_by
    summary = b.groupBy(*keys, "_b").agg(edge(F.struct(*names), F.col(order)).alias("_edge"))
    across = Window.partitionBy(*keys).orderBy("_b")
    carried = summary.select(*keys, "_b", shift("_edge").over(across).alias("_carry"))
    complete = local.filter(F.col(prefix + order).isNotNull())
    ends = (local.filter(F.col(prefix + order).isNull()).drop(*[prefix + c for c in names])
            .join(carried, [*keys, "_b"], "left"))
    ends = ends.select(*[c for c in ends.columns if c != "_carry"],
                       *[F.col(f"_carry.{c}").alias(prefix + c) for c in names])
    return complete.unionByName(ends).drop("_b")
