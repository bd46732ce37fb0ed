"""Jobs over the event topic (read here from its Parquet export with the
Kafka source's columns).  Each takes a session and the folder holding the raw
tables, and returns a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelake.operators import approx, log_audit, reports, routing
from gamelake.plans import write_jobs
from gamelake.plans.request_views import actions
from gamelake.session import apply_json_settings
from gamelake.sources.tables import read_event_log


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_json_settings(spark)
    return read_event_log(spark, data_dir)


def extract_sword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed sword purchase table."""
    return write_jobs.extract_typed_table(_log(spark, data_dir), routing.SWORD)


def extract_guild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed guild join/leave table."""
    return write_jobs.extract_typed_table(_log(spark, data_dir), routing.GUILD)


def extract_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed earn/spend table."""
    return write_jobs.extract_typed_table(_log(spark, data_dir), routing.MONEY)


def log_corrupt_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records that cannot be read as events to a quarantine, with their
    bytes, and list them with the reason."""
    return write_jobs.written(routing.corrupt_records(_log(spark, data_dir), with_value=True), "corrupt-records").drop("value")


def log_unrouted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable events no typed table takes."""
    return routing.unrouted_records(_log(spark, data_dir))


def routing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: every record lands in exactly one place."""
    return routing.routing_reconciliation(_log(spark, data_dir))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable records per event_type string as written."""
    return routing.event_type_counts(_log(spark, data_dir))


def table_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n rows of the sword table by position."""
    return routing.first_rows(routing.extract_sword(_log(spark, data_dir)), n)


def log_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset span, gaps and repeats per topic partition."""
    return log_audit.offset_ranges(read_event_log(spark, data_dir).select(*log_audit.POSITION))


def log_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records exported more than once."""
    return log_audit.duplicate_records(read_event_log(spark, data_dir).select(*log_audit.POSITION))


def log_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records a producer wrote again at the next offset."""
    return log_audit.retry_duplicates(read_event_log(spark, data_dir))


def late_log_records(spark: SparkSession, data_dir: str, lag_us: int = 600_000_000) -> DataFrame:
    """Records more than ``lag_us`` behind the records before them."""
    return log_audit.late_records(read_event_log(spark, data_dir), lag_us)


def log_replay_range(spark: SparkSession, data_dir: str,
                     ranges: dict[tuple[str, int], tuple[int | None, int | None]] | None = None) -> DataFrame:
    """A bounded replay of the topic; by default every partition whole."""
    return log_audit.replay_range(read_event_log(spark, data_dir), ranges)


def custom_event_family(spark: SparkSession, data_dir: str,
                        family: routing.EventFamily | None = None) -> DataFrame:
    """A caller-defined family routed into its own typed table.  The default
    family gathers misspelt or re-cased purchase, guild and money events (any
    event_type that equals a routed type once trimmed and lower-cased but is
    not written exactly), with their sword, guild and amount fields."""
    if family is None:
        family = misspelt_family()
    return routing.extract_custom_family(_log(spark, data_dir), family)


def misspelt_family() -> routing.EventFamily:
    """Events whose type is a routed type written with other case or padding."""
    routed = [t for fam in routing.BUILTIN_FAMILIES for t in fam.event_types]
    normalised = F.lower(F.trim(F.col("event_type")))
    predicate = normalised.isin(*routed) & ~F.col("event_type").isin(*routed)
    fields = T.StructType([T.StructField("sword_name", T.StringType()),
                           T.StructField("guild_name", T.StringType()),
                           T.StructField("amount", T.IntegerType())])
    return routing.EventFamily("misspelt_events", fields, predicate=predicate)


def sword_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per sword from the sword table."""
    return reports.sword_popularity(extract_sword(spark, data_dir))


def most_popular_sword(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The k best-selling swords."""
    return reports.most_popular_swords(sword_popularity(spark, data_dir), k)


def avg_spend_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean spend attempt per user, refused spends included."""
    return reports.average_amount_per_user(extract_money(spark, data_dir), "spend_money")


def avg_earn_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean earn per user."""
    return reports.average_amount_per_user(extract_money(spark, data_dir), "earn_money")


def guild_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users ever seen in each guild's events, leavers included."""
    return reports.guild_distinct_users(extract_guild(spark, data_dir))


def approx_guild_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per guild."""
    return approx.approx_guild_distinct_users(extract_guild(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and upper percentiles of earn and spend amounts."""
    return approx.approx_amount_quantiles(extract_money(spark, data_dir))


def approx_top_swords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter swords and their purchase counts."""
    return approx.heavy_hitter_swords(extract_sword(spark, data_dir))


def batch_typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All routed records of the three families, tagged by family."""
    return routing.routed_families(_log(spark, data_dir))


def money_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request-side money actions against the money events in the topic."""
    return reports.money_reconciliation(actions(spark, data_dir), extract_money(spark, data_dir))
