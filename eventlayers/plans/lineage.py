"""Joins between the typed tables and the envelope table: lineage, orphans,
load delays, key audits, backlog and gold dated by arrival.

Every typed row points to its envelope event by ``event_id``. Identical
payloads in one micro-batch share an id, so one id can be hot; the envelope
side is therefore reduced to distinct rows (or one row per id) before it is
joined, which bounds the pairs per typed row, and adaptive execution splits
a skewed partition of the typed side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlayers.functions.keys import hash_key
from eventlayers.functions.time import utc_date, utc_text
from eventlayers.operators.gold import gold_daily
from eventlayers.operators.joins import spread_keys
from eventlayers.operators.rows import union_all
from eventlayers.operators.silver import new_rows, refine, stored_form
from eventlayers.plans.envelope_reports import duckdb_utc_text
from eventlayers.plans.typed_reports import TYPED_LONG_SQL
from eventlayers.shapes import SHAPES
from eventlayers.sources.tables import all_typed, bronze, typed


def _first_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least envelope stamp per event id."""
    return bronze(spark, data_dir).groupBy("event_id").agg(
        F.min("loaded_at").alias("bronze_loaded_at"))


def gold_by_arrival_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold daily statistics dated by the envelope arrival of each typed row."""
    dated = all_typed(spark, data_dir).join(_first_stamp(spark, data_dir), "event_id", "inner")
    return gold_daily(dated, distinct=True, date_col="bronze_loaded_at")


GOLD_BY_ARRIVAL_SQL = f"""
WITH typed AS ({TYPED_LONG_SQL}),
  first AS (SELECT event_id, MIN(loaded_at) AS b FROM bronze_event GROUP BY event_id),
  per_kind AS (
    SELECT CAST(timezone('UTC', f.b) AS DATE) AS loadedDate,
           COUNT(DISTINCT t.shape_key) AS shapes, SUM(t.area) AS area
    FROM typed t JOIN first f ON t.event_id = f.event_id GROUP BY t.sub_type, 1),
  combined AS (SELECT DISTINCT loadedDate, shapes, area FROM per_kind)
SELECT loadedDate, CAST(SUM(shapes) AS BIGINT) AS numberOfShapes,
       CAST(SUM(area) AS DECIMAL(32,2)) AS totalArea
FROM combined GROUP BY loadedDate
"""


def _seconds_between(later: F.Column, earlier: F.Column) -> F.Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)


def silver_bronze_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typed row paired with every distinct envelope row of its event id."""
    events = bronze(spark, data_dir).distinct()
    pairs = all_typed(spark, data_dir).join(
        events.select("event_id", "event_sub_type", "value",
                      F.col("loaded_at").alias("bronze_loaded_at")), "event_id", "inner")
    micros = F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("bronze_loaded_at"))
    whole = ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")
    return pairs.select("sub_type", "shape_key", "event_id", "event_sub_type", "value",
                        "bronze_loaded_at", F.col("loaded_at").alias("silver_loaded_at"),
                        whole.alias("delay_seconds"))


LINEAGE_SQL = f"""
WITH typed AS ({TYPED_LONG_SQL}),
  events AS (SELECT DISTINCT * FROM bronze_event)
SELECT t.sub_type, t.shape_key, t.event_id, e.event_sub_type, e.value,
       e.loaded_at AS bronze_loaded_at, t.loaded_at AS silver_loaded_at,
       CAST(floor((epoch_us(t.loaded_at) - epoch_us(e.loaded_at)) / 1000000) AS BIGINT)
           AS delay_seconds
FROM typed t JOIN events e ON t.event_id = e.event_id
"""


def silver_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows whose source event id no longer exists in the envelope table."""
    ids = spread_keys(bronze(spark, data_dir), "event_id")
    return all_typed(spark, data_dir).join(ids, "event_id", "left_anti").select(
        "sub_type", "shape_key", "event_id", "loaded_at")


ORPHANS_SQL = f"""
WITH typed AS ({TYPED_LONG_SQL})
SELECT sub_type, shape_key, event_id, loaded_at FROM typed
WHERE event_id NOT IN (SELECT event_id FROM bronze_event)
"""


def load_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed table and load, how long events waited in the envelope table."""
    # Equal events count once; a digest of the payload is enough to tell them apart.
    events = bronze(spark, data_dir).withColumn("value", F.md5("value")).distinct().select(
        "event_id", F.col("loaded_at").alias("bronze_loaded_at"))
    pairs = all_typed(spark, data_dir).join(events, "event_id", "inner")
    delay = _seconds_between(F.col("loaded_at"), F.col("bronze_loaded_at"))
    return pairs.groupBy("sub_type", F.col("loaded_at").alias("silver_loaded_at")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.min(delay).alias("min_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
        F.avg(delay).alias("mean_delay_seconds"))


LOAD_DELAY_SQL = f"""
WITH typed AS ({TYPED_LONG_SQL}),
  events AS (SELECT DISTINCT * FROM bronze_event),
  pairs AS (SELECT t.sub_type, t.loaded_at AS silver_loaded_at,
                   (epoch_us(t.loaded_at) - epoch_us(e.loaded_at)) / 1000000.0 AS d
            FROM typed t JOIN events e ON t.event_id = e.event_id)
SELECT sub_type, silver_loaded_at, COUNT(*) AS pairs, MIN(d) AS min_delay_seconds,
       MAX(d) AS max_delay_seconds, AVG(d) AS mean_delay_seconds
FROM pairs GROUP BY 1, 2
"""


def silver_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows whose stored key differs from the MD5 of their first envelope
    stamp and their stored dimensions (one join for all kinds)."""
    rows = all_typed(spark, data_dir).join(_first_stamp(spark, data_dir), "event_id", "inner")
    expected = hash_key(utc_text(F.col("bronze_loaded_at")), F.col("dim_a").cast("string"),
                        F.coalesce(F.col("dim_b").cast("string"), F.lit("")))
    return (rows.withColumn("expected_key", expected)
            .where(F.col("shape_key") != F.col("expected_key"))
            .select("sub_type", "shape_key", "event_id", "loaded_at", "expected_key"))


KEY_AUDIT_SQL = f"""
WITH typed AS ({TYPED_LONG_SQL}),
  first AS (SELECT event_id, MIN(loaded_at) AS b FROM bronze_event GROUP BY event_id),
  checked AS (
    SELECT t.*, md5({duckdb_utc_text('f.b')} || CAST(t.dim_a AS VARCHAR)
                    || COALESCE(CAST(t.dim_b AS VARCHAR), '')) AS expected_key
    FROM typed t JOIN first f ON t.event_id = f.event_id)
SELECT sub_type, shape_key, event_id, loaded_at, expected_key FROM checked
WHERE shape_key <> expected_key
"""


def silver_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid envelope shape events whose key is not yet in their typed table,
    per kind and UTC date of the envelope stamp."""
    envelope = bronze(spark, data_dir, for_parsing=True)
    frames = []
    for spec in SHAPES:
        refined = refine(envelope, spec)
        valid = stored_form(refined, spec)
        pending = new_rows(valid, typed(spark, data_dir, spec), spec.key_column)
        frames.append(pending.select(F.lit(spec.name).alias("sub_type"),
                                     F.col(spec.key_column).alias("key"),
                                     utc_date(F.col("loaded_at")).alias("loaded_date")))
    return union_all(frames).groupBy("sub_type", "loaded_date").agg(
        F.count(F.lit(1)).alias("pending_rows"), F.count_distinct("key").alias("pending_keys"))


RESULT_SQL = {
    "gold_by_arrival_day": GOLD_BY_ARRIVAL_SQL,
    "silver_bronze_lineage": LINEAGE_SQL,
    "silver_orphan_rows": ORPHANS_SQL,
    "load_delay_summary": LOAD_DELAY_SQL,
    "silver_key_audit": KEY_AUDIT_SQL,
}
