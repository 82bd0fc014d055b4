"""Reports over the stored typed tables: daily statistics, area summaries,
quantiles, top shapes and audits of stored keys and areas.

Each job takes the Spark session and the data folder that holds the tables.
The SQL constants state the same results for DuckDB over views named like the
tables; tests compare each job with its SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlayers.functions.time import utc_date
from eventlayers.operators.gold import daily_stats, gold_daily, running_totals
from eventlayers.operators.rows import union_all
from eventlayers.shapes import SHAPES
from eventlayers.sources.tables import all_typed, typed

# Long form of the three typed tables, shared by the SQL below.
TYPED_LONG_SQL = """
    SELECT 'rectangle' AS sub_type, rectangle_event_id AS shape_key, event_id,
           width AS dim_a, height AS dim_b, CAST(area AS DECIMAL(12,2)) AS area, loaded_at
    FROM silver_rectangle
    UNION ALL
    SELECT 'triangle', triangle_event_id, event_id, base, height,
           CAST(area AS DECIMAL(12,2)), loaded_at
    FROM silver_triangle
    UNION ALL
    SELECT 'circle', circle_event_id, event_id, radius, CAST(NULL AS INTEGER),
           CAST(area AS DECIMAL(12,2)), loaded_at
    FROM silver_circle
"""


def _typed_with(sql: str) -> str:
    return f"WITH typed AS ({TYPED_LONG_SQL})\n{sql}"


# --- gold statistics ---------------------------------------------------------

def gold_daily_shape_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily shape count and total area, as the published gold view computes
    them: per kind and UTC date, distinct keys and summed area; the kinds' rows
    combined as a set (equal rows of two kinds collapse); summed per date."""
    return gold_daily(all_typed(spark, data_dir), distinct=True)


GOLD_DAILY_SQL = _typed_with("""
, per_kind AS (
    SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS loadedDate,
           COUNT(DISTINCT shape_key) AS shapes, SUM(area) AS area
    FROM typed GROUP BY sub_type, 1),
  combined AS (SELECT DISTINCT loadedDate, shapes, area FROM per_kind)
SELECT loadedDate, CAST(SUM(shapes) AS BIGINT) AS numberOfShapes,
       CAST(SUM(area) AS DECIMAL(32,2)) AS totalArea
FROM combined GROUP BY loadedDate
""")


def gold_daily_stats_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics keeping every kind's row, even when two kinds tie."""
    return gold_daily(all_typed(spark, data_dir), distinct=False)


GOLD_DAILY_ALL_ROWS_SQL = _typed_with("""
, per_kind AS (
    SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS loadedDate,
           COUNT(DISTINCT shape_key) AS shapes, SUM(area) AS area
    FROM typed GROUP BY sub_type, 1)
SELECT loadedDate, CAST(SUM(shapes) AS BIGINT) AS numberOfShapes,
       CAST(SUM(area) AS DECIMAL(32,2)) AS totalArea
FROM per_kind GROUP BY loadedDate
""")


def daily_subtype_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date and kind: distinct keys, rows and summed area."""
    return daily_stats(all_typed(spark, data_dir)).select(
        "loadedDate", "sub_type", "shapes", "rows", "area")


DAILY_SUBTYPE_STATS_SQL = _typed_with("""
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS loadedDate, sub_type,
       COUNT(DISTINCT shape_key) AS shapes, COUNT(*) AS rows,
       CAST(SUM(area) AS DECIMAL(22,2)) AS area
FROM typed GROUP BY 1, 2
""")


def gold_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold daily statistics with cumulative shapes and area up to each date."""
    return running_totals(gold_daily_shape_stats(spark, data_dir))


GOLD_RUNNING_TOTALS_SQL = f"""
WITH daily AS ({GOLD_DAILY_SQL})
SELECT loadedDate, numberOfShapes, totalArea,
       CAST(SUM(numberOfShapes) OVER (ORDER BY loadedDate) AS BIGINT) AS cumulative_shapes,
       CAST(SUM(totalArea) OVER (ORDER BY loadedDate) AS DECIMAL(38,2)) AS cumulative_area
FROM daily
"""


def daily_area_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kind's share of each day's total area (ties are not collapsed)."""
    stats = daily_stats(all_typed(spark, data_dir))
    day_total = F.sum("area").over(Window.partitionBy("loadedDate"))
    share = F.when(day_total != 0, F.col("area").cast("double") / day_total.cast("double"))
    return stats.select("loadedDate", "sub_type", "shapes", "area", share.alias("area_share"))


DAILY_AREA_SHARE_SQL = _typed_with("""
, per_kind AS (
    SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS loadedDate, sub_type,
           COUNT(DISTINCT shape_key) AS shapes, CAST(SUM(area) AS DECIMAL(22,2)) AS area
    FROM typed GROUP BY 1, 2)
SELECT loadedDate, sub_type, shapes, area,
       CASE WHEN SUM(area) OVER (PARTITION BY loadedDate) <> 0
            THEN CAST(area AS DOUBLE) / CAST(SUM(area) OVER (PARTITION BY loadedDate) AS DOUBLE)
       END AS area_share
FROM per_kind
""")


# --- summaries ---------------------------------------------------------------

def area_summary_by_subtype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed table: rows, distinct keys, least, greatest, mean and total area."""
    return (all_typed(spark, data_dir).groupBy("sub_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("shape_key").alias("shapes"),
        F.min("area").cast("decimal(12,2)").alias("min_area"),
        F.max("area").cast("decimal(12,2)").alias("max_area"),
        F.sum("area").cast("decimal(22,2)").alias("total_area"),
    ).select("sub_type", "rows", "shapes", "min_area", "max_area", "total_area",
             (F.col("total_area").cast("double") / F.col("rows")).alias("mean_area")))


AREA_SUMMARY_SQL = _typed_with("""
SELECT sub_type, COUNT(*) AS rows, COUNT(DISTINCT shape_key) AS shapes,
       CAST(MIN(area) AS DECIMAL(12,2)) AS min_area, CAST(MAX(area) AS DECIMAL(12,2)) AS max_area,
       CAST(SUM(area) AS DECIMAL(22,2)) AS total_area,
       CAST(SUM(area) AS DOUBLE) / COUNT(*) AS mean_area
FROM typed GROUP BY sub_type
""")


def area_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of area per kind and day.

    ``percentile_approx`` keeps a bounded sketch per group and returns values
    that occur in the group, with rank error at most n / accuracy.
    """
    rows = all_typed(spark, data_dir).select(
        "sub_type", utc_date(F.col("loaded_at")).alias("loadedDate"),
        F.col("area").cast("double").alias("area"))
    q = F.percentile_approx("area", [0.5, 0.9, 0.99], 10000)
    return (rows.groupBy("sub_type", "loadedDate").agg(q.alias("_q"))
            .select("sub_type", "loadedDate",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_daily_distinct_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys per kind and day (HyperLogLog++, 1% standard error)."""
    rows = all_typed(spark, data_dir).select(
        "sub_type", "shape_key", utc_date(F.col("loaded_at")).alias("loadedDate"))
    return rows.groupBy("sub_type", "loadedDate").agg(
        F.approx_count_distinct("shape_key", rsd=0.01).alias("approx_shapes"))


def top_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent dimension tuples of each kind.

    ``row_number() <= 10`` lets Spark keep only the top rows per kind in each
    partition before the final ordering, so no task sorts all tuples of a kind.
    """
    counts = all_typed(spark, data_dir).groupBy("sub_type", "dim_a", "dim_b").agg(
        F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("sub_type").orderBy(
        F.col("rows").desc(), F.col("dim_a").asc(), F.col("dim_b").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= 10).select(
        "sub_type", F.col("rank").cast("int").alias("rank"), "dim_a", "dim_b", "rows")


TOP_DIMENSIONS_SQL = _typed_with("""
, counts AS (SELECT sub_type, dim_a, dim_b, COUNT(*) AS rows FROM typed GROUP BY 1, 2, 3),
  ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY sub_type
                 ORDER BY rows DESC, dim_a ASC NULLS FIRST, dim_b ASC NULLS FIRST) AS rank
             FROM counts)
SELECT sub_type, CAST(rank AS INTEGER) AS rank, dim_a, dim_b, rows FROM ranked WHERE rank <= 10
""")


def silver_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each past load (one stamp per load) inserted into each typed table."""
    return all_typed(spark, data_dir).groupBy("sub_type", "loaded_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("shape_key").alias("keys"),
        F.sum("area").cast("decimal(22,2)").alias("area"),
        F.min("event_id").alias("min_source_event"),
        F.max("event_id").alias("max_source_event"),
    )


LOAD_HISTORY_SQL = _typed_with("""
SELECT sub_type, loaded_at, COUNT(*) AS rows, COUNT(DISTINCT shape_key) AS keys,
       CAST(SUM(area) AS DECIMAL(22,2)) AS area,
       MIN(event_id) AS min_source_event, MAX(event_id) AS max_source_event
FROM typed GROUP BY 1, 2
""")


def nonpositive_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a zero or negative dimension per kind and day, and their negative area."""
    rows = all_typed(spark, data_dir)
    zero = (F.col("dim_a") == 0) | F.coalesce(F.col("dim_b") == 0, F.lit(False))
    negative = (F.col("dim_a") < 0) | F.coalesce(F.col("dim_b") < 0, F.lit(False))
    out = rows.groupBy("sub_type", utc_date(F.col("loaded_at")).alias("loadedDate")).agg(
        F.count(F.when(zero, 1)).alias("zero_rows"),
        F.count(F.when(negative, 1)).alias("negative_rows"),
        F.coalesce(F.sum(F.when(F.col("area") < 0, F.col("area"))),
                   F.lit(0)).cast("decimal(22,2)").alias("negative_area"),
    )
    return out.where(F.col("zero_rows") + F.col("negative_rows") > 0)


NONPOSITIVE_SQL = _typed_with("""
SELECT sub_type, CAST(timezone('UTC', loaded_at) AS DATE) AS loadedDate,
       COUNT(*) FILTER (WHERE dim_a = 0 OR dim_b = 0) AS zero_rows,
       COUNT(*) FILTER (WHERE dim_a < 0 OR dim_b < 0) AS negative_rows,
       CAST(COALESCE(SUM(area) FILTER (WHERE area < 0), 0) AS DECIMAL(22,2)) AS negative_area
FROM typed GROUP BY 1, 2
HAVING COUNT(*) FILTER (WHERE dim_a = 0 OR dim_b = 0)
     + COUNT(*) FILTER (WHERE dim_a < 0 OR dim_b < 0) > 0
""")


# --- audits of stored keys and areas -----------------------------------------

def silver_area_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows whose stored area differs from the area of their stored dimensions."""
    frames = []
    for spec in SHAPES:
        stored = typed(spark, data_dir, spec)
        exact = spec.measure(*[F.col(d) for d in spec.dims])
        frames.append(
            stored.withColumn("_exact", exact.cast("decimal(38,2)"))
            .where(~F.col(spec.measure_name).cast("decimal(38,2)").eqNullSafe(F.col("_exact")))
            .select(F.lit(spec.name).alias("sub_type"),
                    F.col(spec.key_column).alias("shape_key"), "event_id", "loaded_at",
                    F.col(spec.measure_name).cast("decimal(12,2)").alias("area"),
                    F.col("_exact").try_cast("decimal(12,2)").alias("expected_area")))
    return union_all(frames).select(
        "sub_type", "shape_key", "event_id", "loaded_at", "area", "expected_area")


def silver_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys shared by more than one distinct dimension tuple within a typed table."""
    rows = all_typed(spark, data_dir)
    per_key = rows.groupBy("sub_type", "shape_key").agg(
        F.count_distinct(F.struct("dim_a", "dim_b")).alias("variants"),
        F.count(F.lit(1)).alias("rows"))
    return per_key.where(F.col("variants") > 1)


KEY_COLLISIONS_SQL = _typed_with("""
SELECT sub_type, shape_key, COUNT(DISTINCT (dim_a, dim_b)) AS variants, COUNT(*) AS rows
FROM typed GROUP BY 1, 2 HAVING COUNT(DISTINCT (dim_a, dim_b)) > 1
""")


def silver_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with several rows on a date, and the extra rows and area they add."""
    rows = all_typed(spark, data_dir).select(
        "sub_type", "shape_key", "area", utc_date(F.col("loaded_at")).alias("loadedDate"))
    per_key = rows.groupBy("sub_type", "loadedDate", "shape_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("area").alias("total"), F.min("area").alias("least"))
    repeated = per_key.where(F.col("n") > 1)
    return repeated.groupBy("sub_type", "loadedDate").agg(
        F.count(F.lit(1)).alias("repeated_keys"),
        F.sum(F.col("n") - 1).cast("bigint").alias("extra_rows"),
        F.sum(F.col("total") - F.col("least")).cast("decimal(22,2)").alias("extra_area"))


REPEATED_KEYS_SQL = _typed_with("""
, per_key AS (
    SELECT sub_type, CAST(timezone('UTC', loaded_at) AS DATE) AS loadedDate, shape_key,
           COUNT(*) AS n, SUM(area) AS total, MIN(area) AS least
    FROM typed GROUP BY 1, 2, 3 HAVING COUNT(*) > 1)
SELECT sub_type, loadedDate, COUNT(*) AS repeated_keys, CAST(SUM(n - 1) AS BIGINT) AS extra_rows,
       CAST(SUM(total - least) AS DECIMAL(22,2)) AS extra_area
FROM per_key GROUP BY 1, 2
""")


# Query name -> SQL that states its result, for tests.
RESULT_SQL = {
    "gold_daily_shape_stats": GOLD_DAILY_SQL,
    "gold_daily_stats_all_rows": GOLD_DAILY_ALL_ROWS_SQL,
    "daily_subtype_stats": DAILY_SUBTYPE_STATS_SQL,
    "gold_running_totals": GOLD_RUNNING_TOTALS_SQL,
    "daily_area_share": DAILY_AREA_SHARE_SQL,
    "area_summary_by_subtype": AREA_SUMMARY_SQL,
    "top_dimensions": TOP_DIMENSIONS_SQL,
    "silver_load_history": LOAD_HISTORY_SQL,
    "nonpositive_dimensions": NONPOSITIVE_SQL,
    "silver_key_collisions": KEY_COLLISIONS_SQL,
    "silver_repeated_keys": REPEATED_KEYS_SQL,
}
