"""Upkeep of the typed tables: mending their history, adding columns and merging small files.

All of them rewrite a named table as a whole. The new rows are written beside the old ones
and the table then points to them, so a rewrite that breaks off changes nothing.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlayers.catalog import create_layers
from eventlayers.functions.keys import hash_key
from eventlayers.functions.payload import read_fields
from eventlayers.functions.time import utc_text
from eventlayers.operators.rows import union_all
from eventlayers.operators.silver import load_table
from eventlayers.plans.envelope_reports import duckdb_utc_text
from eventlayers.plans.loads import RUN_AT
from eventlayers.plans.nightly import namespaces
from eventlayers.plans.typed_reports import TYPED_LONG_SQL
from eventlayers.session import run_dir, utc_stamp
from eventlayers.shapes import SHAPES
from eventlayers.sources.parts import location, replace_rows
from eventlayers.sources.tables import bronze, typed, typed_long
from eventlayers.spec import SubtypeSpec

# Rows that one generated array stands for at most.
REPEATS = 10_000
FILE_BYTES = 128 << 20


def repeated(rows: DataFrame, times: Column) -> DataFrame:
    """Each row as often as ``times`` says; a high number is dealt over the cluster."""
    blocks = rows.withColumn("_times", times).withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("_times") - 1) / REPEATS).cast("int"))))
    left = F.least(F.lit(REPEATS), F.col("_times") - F.col("_block") * REPEATS).cast("int")
    return blocks.hint("rebalance").select(*rows.columns, F.explode(F.sequence(F.lit(1), left)).alias("_n")).drop("_n")


def repaired(rows: DataFrame, events: DataFrame, spec: SubtypeSpec) -> DataFrame:
    """The rows of a typed table with their areas and keys worked out anew.

    The measure follows from the stored dimensions. The key follows from them and
    the first stamp of the row's event; without an event it stays. Equal rows are
    kept as often as ``events`` has their event, all of them without one.
    Dimensions, event ids and load stamps never change.
    """
    known = events.groupBy("event_id").agg(F.min("loaded_at").alias("_first"), F.count(F.lit(1)).alias("_events"))
    # Equal rows travel as one, so an event with many of them doesn't fill one task.
    distinct = rows.groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("_copies"))
    expected = hash_key(utc_text("_first"), *[F.col(d).cast("string") for d in spec.dims])
    changed = {
        spec.key_column: F.when(F.col("_first").isNotNull(), expected).otherwise(F.col(spec.key_column)),
        spec.measure_name: spec.measure(*[F.col(d) for d in spec.dims]).cast(spec.measure_type),
    }
    mended = distinct.join(known, "event_id", "left").select(
        *[changed.get(name, F.col(name)).alias(name) for name in spec.columns], "_copies", "_events")
    merged = mended.groupBy(*spec.columns, "_events").agg(F.sum("_copies").alias("_copies"))
    return repeated(merged, F.least("_copies", F.coalesce("_events", "_copies"))).select(*spec.columns)


REPAIR_SQL = f"""
WITH typed AS ({TYPED_LONG_SQL}),
  events AS (SELECT event_id, MIN(loaded_at) AS b, COUNT(*) AS n FROM bronze_event GROUP BY event_id),
  mended AS (
    SELECT t.sub_type, t.event_id, t.dim_a, t.dim_b, t.loaded_at, e.n,
           COALESCE(md5({duckdb_utc_text('e.b')} || CAST(t.dim_a AS VARCHAR) || COALESCE(CAST(t.dim_b AS VARCHAR), '')),
                    t.shape_key) AS shape_key,
           CAST(CASE t.sub_type
                WHEN 'rectangle' THEN CAST(t.dim_a AS HUGEINT) * t.dim_b
                WHEN 'triangle' THEN sign(t.dim_a) * sign(t.dim_b) * ((abs(CAST(t.dim_a AS HUGEINT) * t.dim_b) + 1) // 2)
                ELSE round(pi() * (CAST(t.dim_a AS DOUBLE) * t.dim_a), 2) END AS DECIMAL(12,2)) AS area
    FROM typed t LEFT JOIN events e ON t.event_id = e.event_id),
  numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sub_type, shape_key, event_id, dim_a, dim_b, area, loaded_at) AS copy
    FROM mended)
SELECT sub_type, shape_key, event_id, dim_a, dim_b, area, loaded_at FROM numbered WHERE n IS NULL OR copy <= n
"""


def with_extras(rows: DataFrame, events: DataFrame, spec: SubtypeSpec) -> DataFrame:
    """The rows of a typed table with the extra members of ``spec`` from their events.

    Where several envelope rows share an event id, the least text counts, in
    code-point order. A text that a row has already stays.
    """
    read = events.select("event_id", read_fields("value", spec.extras).alias("_read"))
    known = read.groupBy("event_id").agg(*[F.min(f"_read.{name}").alias(f"_{name}") for name in spec.extras])
    # Equal rows travel as one, so an event with many of them doesn't fill one task.
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    found = {name: (F.coalesce(name, f"_{name}") if name in rows.columns else F.col(f"_{name}")).alias(name)
             for name in spec.extras}
    filled = distinct.join(known, "event_id", "left").select(
        *[found.get(name, F.col(name)) for name in spec.columns], "_copies")
    return repeated(filled, F.col("_copies")).select(*spec.columns)


def add_extras(spark: SparkSession, name: str, events: DataFrame, spec: SubtypeSpec) -> None:
    """Give the named typed table a column for each extra member of ``spec`` that it
    lacks, filled for all its rows.

    Readers find the new columns empty until the filled rows take the place of the
    old ones at once. Repeating a broken-off run completes it.
    """
    missing = [column for column in spec.extras if column not in spark.table(name).columns]
    if missing:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(f'`{column}` STRING' for column in missing)})")
    replace_rows(with_extras(spark.table(name), events, spec), name)


def compact_table(spark: SparkSession, name: str, key: str, file_bytes: int = FILE_BYTES) -> None:
    """Rewrite the files of the named table into fewer ones of about ``file_bytes``,
    with the rows of a key in one file."""
    stored = spark.table(name)
    files, size = (stored.select("_metadata.file_path", "_metadata.file_size").distinct()
                   .agg(F.count(F.lit(1)), F.sum("file_size")).first())
    fewer = max(1, min(files - 1, math.ceil((size or 0) / file_bytes)))
    replace_rows(stored.repartition(fewer, key), name)


def _layers(spark: SparkSession, job: str) -> str:
    """New namespaces with empty typed tables for one run of ``job``; their prefix."""
    prefix = f"{job}_{uuid.uuid4().hex[:8]}_"
    create_layers(spark, folder=run_dir(spark, job), **namespaces(prefix))
    return prefix


def silver_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed tables after wrong keys and areas are mended and rows that a
    retried load wrote twice are taken out."""
    prefix = _layers(spark, "history_repair")
    frames = []
    for spec in SHAPES:
        name = f"{prefix}silver.{spec.name}"
        typed(spark, data_dir, spec).write.insertInto(name)
        replace_rows(repaired(spark.table(name), bronze(spark, data_dir), spec), name)
        frames.append(typed_long(spark.table(name), spec))
    return union_all(frames)


def silver_add_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed tables with the colour of each shape, which they used to drop:
    filled in for stored rows, and read by the load that follows."""
    prefix = _layers(spark, "add_colour")
    events, quarantine = bronze(spark, data_dir, for_parsing=True), run_dir(spark, "add_colour")
    frames = []
    for spec in SHAPES:
        name, coloured = f"{prefix}silver.{spec.name}", spec.with_extras("colour")
        typed(spark, data_dir, spec).write.insertInto(name)
        add_extras(spark, name, events, coloured)
        load_table(spark, events, coloured, name, clock=utc_stamp(RUN_AT),
                   quarantine_dir=f"{quarantine}/{spec.name}")
        frames.append(typed_long(spark.table(name), coloured, keep=("colour",)))
    return union_all(frames)


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each typed table holds, in how many files, before and after the files
    of its loads are merged."""
    prefix = _layers(spark, "compaction")
    frames = []
    for spec in SHAPES:
        name = f"{prefix}silver.{spec.name}"
        # As its loads left it: every load has files of its own.
        (typed(spark, data_dir, spec).withColumn("load", F.unix_micros("loaded_at"))
         .write.partitionBy("load").mode("append").parquet(location(spark, name)))
        spark.catalog.refreshTable(name)
        before = spark.table(name).agg(F.count_distinct("_metadata.file_path")).first()[0]
        compact_table(spark, name, spec.key_column)
        rows = spark.table(name).select("*", F.col("_metadata.file_path").alias("file"))
        keys = rows.groupBy(spec.key_column).agg(
            F.count(F.lit(1)).alias("rows"), F.sum(spec.measure_name).alias("area"), F.count_distinct("file").alias("files"))
        totals = keys.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows_total"),
                          F.count(F.lit(1)).alias("keys_total"),
                          F.coalesce(F.sum("area"), F.lit(0)).cast("decimal(22,2)").alias("area_total"),
                          F.count_if(F.col("files") > 1).alias("split_keys"))
        files = rows.agg(F.count_distinct("file").alias("files_after"))
        frames.append(totals.join(F.broadcast(files)).select(
            F.lit(spec.table).alias("table_name"), "rows_total", "keys_total", "area_total", "split_keys",
            F.lit(before).cast("bigint").alias("files_before"), "files_after"))
    return union_all(frames)


RESULT_SQL = {
    "silver_history_repair": REPAIR_SQL,
}
