"""Nightly loads that went wrong: nights that were missed, and one that broke off."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlayers.operators.rows import union_all
from eventlayers.operators.silver import for_reuse, load_kind, new_rows, quarantine_form, refine, stored_form
from eventlayers.plans.loads import RUN_AT, split_load
from eventlayers.session import run_dir, utc_stamp
from eventlayers.shapes import CIRCLE, RECTANGLE, SHAPES
from eventlayers.sources.keyed import add_keyed, unstored
from eventlayers.sources.parts import read_parts, stage_part
from eventlayers.sources.tables import bronze, typed
from eventlayers.spec import SubtypeSpec

FIRST_NIGHT = "2024-03-15 01:30:00"
NIGHTS = 7
RERUN_AT = "2024-03-21 02:30:00"

NIGHT_COLUMNS = ("run_at timestamp, table_name string, rows_inserted bigint, keys_inserted bigint, "
                 "area_inserted decimal(22,2), rows_total bigint")


def load_keyed(spark: SparkSession, envelope: DataFrame, spec: SubtypeSpec, name: str, folder: str,
               quarantine_dir: str, clock) -> tuple:
    """Insert-only load of one kind into the keyed table ``name``: the rows, distinct
    keys and total measure that it added."""
    refined = for_reuse(refine(envelope, spec, clock=clock)).persist()
    quarantine_form(refined).write.mode("append").parquet(quarantine_dir)
    fresh = unstored(stored_form(refined, spec), spark.table(name), spec.keys).select(*spec.columns).persist()
    added = fresh.agg(F.count(F.lit(1)), F.count_distinct(*spec.keys),
                      F.coalesce(F.sum(spec.measure_name), F.lit(0)).cast("decimal(22,2)")).first()
    if added[0]:
        add_keyed(fresh, name, spec.keys, folder)
    fresh.unpersist()
    refined.unpersist()
    return tuple(added)


def nights(first: str, count: int) -> Iterator[tuple[datetime | None, datetime]]:
    """The clock of the night before (none for the first) and of each night."""
    start = datetime.fromisoformat(first).replace(tzinfo=timezone.utc)
    for number in range(count):
        yield (start + timedelta(days=number - 1) if number else None), start + timedelta(days=number)


def silver_missed_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """A week of missed loads made up for in order: what each night adds to each
    typed table, with the clock it should have had.

    A night takes the events that had arrived by then. Those of earlier nights are
    stored or set aside already, so it reads only the ones since. The tables are
    stored by key, and no load moves stored rows.
    """
    run, suffix = run_dir(spark, "silver_missed_nights"), uuid.uuid4().hex[:12]
    envelope, totals, report = bronze(spark, data_dir, for_parsing=True), {}, []
    for spec in SHAPES:
        stored = typed(spark, data_dir, spec)
        add_keyed(stored, f"{spec.table}_{suffix}", spec.keys, f"{run}/{spec.table}")
        totals[spec.table] = stored.count()
    for before, night in nights(FIRST_NIGHT, NIGHTS):
        arrived = envelope.where(F.col("loaded_at") < F.lit(night))
        if before is not None:
            arrived = arrived.where(F.col("loaded_at") >= F.lit(before))
        for spec in SHAPES:
            added = load_keyed(spark, arrived, spec, f"{spec.table}_{suffix}", f"{run}/{spec.table}",
                               f"{run}/quarantine/{spec.table}", F.lit(night))
            totals[spec.table] += added[0]
            report.append((night, spec.table, *added, totals[spec.table]))
    for spec in SHAPES:
        # Takes the name out of the catalog; the files stay.
        spark.sql(f"DROP TABLE {spec.table}_{suffix}")
    return spark.createDataFrame(report, NIGHT_COLUMNS)


def _as_read(spark: SparkSession, tables: dict[str, str], moment: str) -> DataFrame:
    """What a reader finds in each typed table."""
    return union_all([
        read_parts(spark, tables[spec.table], spec.ddl()).agg(
            F.count(F.lit(1)).alias("rows_total"), F.count_distinct(spec.key_column).alias("keys_total"),
            F.coalesce(F.sum(spec.measure_name), F.lit(0)).cast("decimal(22,2)").alias("area_total"),
            F.max("loaded_at").alias("last_loaded_at"),
        ).select(F.lit(moment).alias("moment"), F.lit(spec.table).alias("table_name"), "*") for spec in SHAPES])


def silver_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed tables before a split load, after it broke off and after its rerun.

    Circles are loaded when the job dies with half of the new rectangles written.
    They lie out of readers' sight and stay there; the rerun writes all new
    rectangles as a part of its own.
    """
    run = run_dir(spark, "silver_interrupted_load")
    envelope, report = bronze(spark, data_dir, for_parsing=True), f"{run}/report"
    tables = {spec.table: f"{run}/{spec.table}" for spec in SHAPES}
    for spec in SHAPES:
        typed(spark, data_dir, spec).write.parquet(tables[spec.table])
    _as_read(spark, tables, "before").write.parquet(report)

    clock = utc_stamp(RUN_AT)
    load_kind(spark, envelope, CIRCLE, tables[CIRCLE.table], f"{run}/quarantine-1/{CIRCLE.table}", clock=clock)
    stored = read_parts(spark, tables[RECTANGLE.table], RECTANGLE.ddl())
    fresh = new_rows(stored_form(refine(envelope, RECTANGLE, clock=clock), RECTANGLE), stored, RECTANGLE.keys)
    half = fresh.where(F.pmod(F.xxhash64("event_id"), F.lit(2)) == 0).select(*RECTANGLE.columns)
    stage_part(half, tables[RECTANGLE.table])
    _as_read(spark, tables, "broken_off").write.mode("append").parquet(report)

    split_load(spark, envelope, tables, f"{run}/quarantine-2", utc_stamp(RERUN_AT))
    _as_read(spark, tables, "rerun").write.mode("append").parquet(report)
    return spark.read.parquet(report)
