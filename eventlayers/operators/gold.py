"""Gold layer: daily statistics over the typed tables.

:func:`daily_stats` gives per kind and UTC date the distinct keys, rows and
summed area. :func:`combine_stats` folds the kinds into one row per date. The
published definition combines the per-kind ``(date, shapes, area)`` rows as a
set, so two kinds with exactly equal rows on a date count once; pass
``distinct=False`` to keep every kind's row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlayers.functions.time import utc_date, utc_day_range
from eventlayers.operators.rows import union_all
from eventlayers.shapes import SHAPES
from eventlayers.sources.parts import read_parts
from eventlayers.sources.tables import typed_long

GOLD_COLUMNS = ["loadedDate", "numberOfShapes", "totalArea"]


def daily_stats(typed_rows: DataFrame, date_col: str = "loaded_at") -> DataFrame:
    """Per sub_type and UTC date: shapes (distinct keys), rows, area (sum).

    Input is the common long form (sub_type, shape_key, area, loaded_at).
    The distinct count aggregates partially on (kind, date, key) before the
    shuffle, so a hot key costs one row per partition.
    """
    return (typed_rows
            .select("sub_type", "shape_key", "area", utc_date(F.col(date_col)).alias("loadedDate"))
            .groupBy("loadedDate", "sub_type")
            .agg(F.count_distinct("shape_key").alias("shapes"),
                 F.count(F.lit(1)).alias("rows"),
                 F.sum("area").cast("decimal(22,2)").alias("area")))


def combine_stats(stats: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per date: numberOfShapes and totalArea summed over kinds."""
    parts = stats.select("loadedDate", "shapes", "area")
    if distinct:
        parts = parts.distinct()
    return (parts.groupBy("loadedDate")
            .agg(F.sum("shapes").cast("bigint").alias("numberOfShapes"),
                 F.sum("area").cast("decimal(32,2)").alias("totalArea")))


def gold_daily(typed_rows: DataFrame, distinct: bool = True,
               date_col: str = "loaded_at") -> DataFrame:
    """Daily shape count and total area across kinds."""
    return combine_stats(daily_stats(typed_rows, date_col), distinct=distinct)


def running_totals(daily: DataFrame) -> DataFrame:
    """Cumulative shapes and area by date.

    The daily table has one row per date, a few thousand rows for years of
    data, so a single ordered window over it is cheap.
    """
    upto = Window.orderBy("loadedDate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "loadedDate", "numberOfShapes", "totalArea",
        F.sum("numberOfShapes").over(upto).cast("bigint").alias("cumulative_shapes"),
        F.sum("totalArea").over(upto).cast("decimal(38,2)").alias("cumulative_area"),
    )


def replace_days(rows: DataFrame, path: str, column: str, days: list[date] | None) -> None:
    """Write ``rows`` to the table at ``path``, which has a folder for each day in
    ``column``. Only days of ``rows`` are replaced, and those of ``days`` without rows
    are left empty; with None for ``days`` nothing is there to empty. ``rows`` may
    come from the table itself."""
    left = set() if days is None else set(days) - {row[0] for row in rows.select(column).distinct().collect()}
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))
    if left:
        nothing = rows.sparkSession.createDataFrame([], rows.drop(column).schema)
        for day in left:
            nothing.write.mode("overwrite").parquet(f"{path}/{column}={day}")


def refresh_daily_table(spark: SparkSession, typed_tables: dict[str, str], gold_path: str,
                        days: DataFrame | None = None, specs=SHAPES) -> None:
    """Write the daily statistics of the typed tables to the gold table,
    partitioned by date.

    With ``days`` (a column ``day`` of UTC dates), only those dates are
    recomputed and their partitions replaced (dynamic partition overwrite);
    other dates keep their stored rows. The range from the first to the last
    day reaches the Parquet scan, so row groups outside it are skipped. A date
    left without typed rows disappears. Rerunning it writes the same rows, so a
    retried or replayed refresh is harmless.
    """
    if days is not None:
        asked = sorted(row[0] for row in days.select("day").distinct().collect())
        if not asked:
            return
    frames = []
    for spec in specs:
        rows = read_parts(spark, typed_tables[spec.table], spec.ddl())
        if days is not None:
            rows = rows.where(utc_day_range("loaded_at", asked[0], asked[-1]) & utc_date("loaded_at").isin(asked))
        frames.append(typed_long(rows, spec))
    gold = combine_stats(daily_stats(union_all(frames)), distinct=True).persist()
    try:
        replace_days(gold, gold_path, "loadedDate", None if days is None else asked)
    finally:
        gold.unpersist()
