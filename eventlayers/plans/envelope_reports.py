"""Reports over the stored envelope table: id audits, micro-batch profiles,
unrouted and near-miss kinds, hot payloads, dropped payload fields, and the
daily statistics of the activity family.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlayers.activity import refine_activity
from eventlayers.functions.payload import trimmed
from eventlayers.functions.time import utc_date
from eventlayers.operators.bronze import event_id
from eventlayers.operators.rows import rows_where, union_all
from eventlayers.shapes import FAMILY, SHAPES
from eventlayers.sources.tables import bronze


def duckdb_utc_text(ts: str) -> str:
    """DuckDB text of a stamp: UTC seconds plus the fraction without trailing zeros."""
    frac = f"epoch_us({ts}) % 1000000"
    return (f"(strftime(timezone('UTC', {ts}), '%Y-%m-%d %H:%M:%S') || "
            f"CASE WHEN {frac} = 0 THEN '' ELSE '.' || "
            f"rtrim(lpad(CAST({frac} AS VARCHAR), 6, '0'), '0') END)")


def bronze_duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids on two or more envelope rows, with rows and distinct events per id.

    The distinct count groups by (id, row) first; that partial aggregation
    collapses a hot repeated event before the shuffle.
    """
    rows = bronze(spark, data_dir)
    per_id = rows.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_type", "event_sub_type", "value", "loaded_at")
        .alias("distinct_rows"),
        F.min("loaded_at").alias("first_loaded_at"))
    return per_id.where(F.col("rows") >= 2)


DUPLICATE_EVENT_IDS_SQL = """
SELECT event_id, COUNT(*) AS rows,
       COUNT(DISTINCT (event_type, event_sub_type, value, loaded_at)) AS distinct_rows,
       MIN(loaded_at) AS first_loaded_at
FROM bronze_event GROUP BY event_id HAVING COUNT(*) >= 2
"""


def bronze_event_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope rows whose stored id is not the MD5 of stamp text, kind and payload."""
    rows = bronze(spark, data_dir)
    expected = event_id(F.col("loaded_at"), F.col("event_sub_type"), F.col("value"))
    return (rows.withColumn("expected_event_id", expected)
            .where(F.col("event_id") != F.col("expected_event_id"))
            .select("event_id", "event_type", "event_sub_type", "loaded_at", "expected_event_id"))


EVENT_ID_AUDIT_SQL = f"""
SELECT event_id, event_type, event_sub_type, loaded_at, expected_event_id
FROM (SELECT *, md5({duckdb_utc_text('loaded_at')} || event_sub_type || value) AS expected_event_id
      FROM bronze_event)
WHERE event_id <> expected_event_id
"""


def bronze_microbatch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch stamp: rows, distinct events, shape rows and distinct kinds."""
    return bronze(spark, data_dir).groupBy("loaded_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.count(F.when(F.col("event_type") == FAMILY, 1)).alias("shape_rows"),
        F.count_distinct("event_type", "event_sub_type").alias("distinct_kinds"))


MICROBATCH_PROFILE_SQL = """
SELECT loaded_at, COUNT(*) AS rows, COUNT(DISTINCT event_id) AS distinct_events,
       COUNT(*) FILTER (WHERE event_type = 'shape') AS shape_rows,
       COUNT(DISTINCT (event_type, event_sub_type)) AS distinct_kinds
FROM bronze_event GROUP BY loaded_at
"""


def _registered(family_col: str = "event_type", kind_col: str = "event_sub_type"):
    return (F.col(family_col) == FAMILY) & F.col(kind_col).isin(*[s.name for s in SHAPES])


def unrouted_subtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope (family, kind) pairs that no typed table takes, with volume and time range."""
    rows = bronze(spark, data_dir).where(~_registered())
    return rows.groupBy("event_type", "event_sub_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))


UNROUTED_SQL = """
SELECT event_type, event_sub_type, COUNT(*) AS rows,
       MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
FROM bronze_event
WHERE NOT (event_type = 'shape' AND event_sub_type IN ('rectangle', 'triangle', 'circle'))
GROUP BY 1, 2
"""


def subtype_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape kinds equal to a registered kind only after trimming and lower-casing."""
    names = [s.name for s in SHAPES]
    rows = bronze(spark, data_dir).where(
        (F.col("event_type") == FAMILY) & ~F.col("event_sub_type").isin(*names))
    per_kind = rows.groupBy("event_sub_type").agg(F.count(F.lit(1)).alias("rows"))
    folded = F.lower(trimmed(F.col("event_sub_type")))
    return (per_kind.withColumn("registered_as", folded)
            .where(F.col("registered_as").isin(*names))
            .select("event_sub_type", "registered_as", "rows"))


def top_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most repeated payload texts of each kind.

    Counting aggregates partially before the shuffle, so a hot payload costs
    one row per partition; ``row_number() <= 5`` keeps only the top rows of
    each kind per partition before the final ordering.
    """
    counts = bronze(spark, data_dir).groupBy("event_sub_type", "value").agg(
        F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("event_sub_type").orderBy(F.col("rows").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= 5).select(
        "event_sub_type", F.col("rank").cast("int").alias("rank"), "value", "rows")


TOP_PAYLOADS_SQL = """
SELECT event_sub_type, CAST(rank AS INTEGER) AS rank, value, rows FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY event_sub_type ORDER BY rows DESC, value ASC) AS rank
    FROM (SELECT event_sub_type, value, COUNT(*) AS rows FROM bronze_event GROUP BY 1, 2))
WHERE rank <= 5
"""


def payload_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level payload members beyond each shape kind's declared members."""
    frames = []
    rows = bronze(spark, data_dir)
    for spec in SHAPES:
        declared = ["type", *spec.dims]
        keys = (rows.where((F.col("event_type") == spec.family)
                           & (F.col("event_sub_type") == spec.name))
                .select("event_sub_type",
                        F.explode(F.array_distinct(F.json_object_keys("value"))).alias("field")))
        frames.append(keys.where(~F.col("field").isin(*declared)))
    return union_all(frames).groupBy("event_sub_type", "field").agg(F.count(F.lit(1)).alias("rows"))


def activity_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events, rows and amount per activity kind, dated by envelope arrival."""
    valid = rows_where(refine_activity(bronze(spark, data_dir, for_parsing=True)),
                       F.col("reason").isNull())
    return valid.groupBy(utc_date(F.col("bronze_loaded_at")).alias("loadedDate"), "sub_type").agg(
        F.count_distinct("id").alias("events"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"))


RESULT_SQL = {
    "bronze_duplicate_event_ids": DUPLICATE_EVENT_IDS_SQL,
    "bronze_event_id_audit": EVENT_ID_AUDIT_SQL,
    "bronze_microbatch_profile": MICROBATCH_PROFILE_SQL,
    "unrouted_subtypes": UNROUTED_SQL,
    "top_payloads": TOP_PAYLOADS_SQL,
}
