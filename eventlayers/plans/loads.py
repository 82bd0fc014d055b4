"""Write jobs of the silver and gold layers.

Each job opens writable copies of the stored tables in a fresh run folder
under the shared checkpoint folder, runs the load there and reads the result
back, so the stored inputs are never changed. The loads themselves
(:func:`eventlayers.operators.silver.load_kind`) are insert-only: they append
rows whose surrogate key is not stored yet and set invalid rows aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlayers import activity
from eventlayers.catalog import publish_view
from eventlayers.functions.time import utc_date, utc_text
from eventlayers.operators.gold import refresh_daily_table
from eventlayers.operators.silver import (TYPED_QUARANTINE_COLUMNS, dedupe_shapes, for_reuse,
                                          load_kind, quarantine_form, refine, route)
from eventlayers.operators.rows import rows_where, union_all
from eventlayers.plans.typed_reports import GOLD_DAILY_SQL
from eventlayers.sales import ORDER_LINE, order_line_events
from eventlayers.session import run_dir, utc_stamp
from eventlayers.shapes import CIRCLE, HEXAGON, RECTANGLE, SHAPES, TRIANGLE, triangle_with_cents
from eventlayers.sources.parts import read_parts
from eventlayers.sources.tables import ENVELOPE_COLUMNS, bronze, read_table, spread, table_path, typed, typed_long
from eventlayers.spec import SubtypeSpec

# The clock of the scheduled load that these jobs replay.
RUN_AT = "2024-03-21 01:30:00"
SECOND_RUN_AT = "2024-03-22 01:30:00"


def _open_copy(frame: DataFrame, path: str) -> str:
    """Write ``frame`` as the writable table at ``path``."""
    frame.write.mode("errorifexists").parquet(path)
    return path


def _create_empty(spark: SparkSession, spec: SubtypeSpec, path: str) -> str:
    """An empty typed table with the spec's schema."""
    spark.createDataFrame([], spec.ddl()).write.mode("errorifexists").parquet(path)
    return path


def _read_typed(spark: SparkSession, spec: SubtypeSpec, path: str) -> DataFrame:
    return read_parts(spark, path, spec.ddl())


def _load_one(spark: SparkSession, data_dir: str, spec: SubtypeSpec, job: str) -> DataFrame:
    run = run_dir(spark, job)
    table = _open_copy(typed(spark, data_dir, spec), f"{run}/{spec.table}")
    load_kind(spark, bronze(spark, data_dir, for_parsing=True), spec, table,
              quarantine_dir=f"{run}/quarantine/{spec.table}", clock=utc_stamp(RUN_AT))
    return _read_typed(spark, spec, table)


def silver_load_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The circle table after an insert-only load of new valid circle events."""
    return _load_one(spark, data_dir, CIRCLE, "silver_load_circle")


def silver_load_rectangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rectangle table after an insert-only load of new valid rectangle events."""
    return _load_one(spark, data_dir, RECTANGLE, "silver_load_rectangle")


def silver_load_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The triangle table after an insert-only load of new valid triangle events."""
    return _load_one(spark, data_dir, TRIANGLE, "silver_load_triangle")


def split_load(spark: SparkSession, envelope: DataFrame, tables: dict[str, str],
               quarantine_root: str, clock, specs=SHAPES) -> dict[str, int]:
    """Load every registered kind in turn; returns rows appended per table.

    Kinds without a spec, other families and mis-cased kinds stay in the
    envelope table. Each kind is routed by name, so an unregistered name fails.
    """
    inserted = {}
    for spec in specs:
        inserted[spec.table] = route(spark, envelope, specs, spec.name, tables[spec.table],
                                     quarantine_dir=f"{quarantine_root}/{spec.table}", clock=clock)
    return inserted


def _table_report(spark: SparkSession, tables: dict[str, str], counts: dict[str, list[int]],
                  names: list[str]) -> DataFrame:
    frames = []
    for spec in SHAPES:
        stored = _read_typed(spark, spec, tables[spec.table])
        summary = stored.agg(F.count(F.lit(1)).alias("rows_total"),
                             F.count_distinct(spec.key_column).alias("keys_total"))
        frames.append(summary.select(
            F.lit(spec.table).alias("table_name"),
            *[F.lit(counts[spec.table][i]).cast("bigint").alias(n) for i, n in enumerate(names)],
            "rows_total", "keys_total"))
    return union_all(frames)


def silver_split_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One split load of circle, rectangle and triangle: rows each table gained,
    and its rows and distinct keys afterwards."""
    run = run_dir(spark, "silver_split_load")
    tables = {s.table: _open_copy(typed(spark, data_dir, s), f"{run}/{s.table}") for s in SHAPES}
    envelope = bronze(spark, data_dir, for_parsing=True)
    inserted = split_load(spark, envelope, tables, f"{run}/quarantine",
                          utc_stamp(RUN_AT))
    return _table_report(spark, tables, {t: [n] for t, n in inserted.items()}, ["rows_inserted"])


def silver_rerun_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two split loads with different clocks; the second appends nothing."""
    run = run_dir(spark, "silver_rerun_idempotent")
    tables = {s.table: _open_copy(typed(spark, data_dir, s), f"{run}/{s.table}") for s in SHAPES}
    envelope = bronze(spark, data_dir, for_parsing=True)
    first = split_load(spark, envelope, tables, f"{run}/quarantine-1", utc_stamp(RUN_AT))
    second = split_load(spark, envelope, tables, f"{run}/quarantine-2", utc_stamp(SECOND_RUN_AT))
    counts = {t: [first[t], second[t]] for t in first}
    report = _table_report(spark, tables, counts, ["inserted_first", "inserted_second"])
    return report.select("table_name", "inserted_first", "inserted_second", "rows_total")


def silver_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope rows of the shape kinds that fail typed validation, with the reason,
    written to a quarantine table and read back."""
    run = run_dir(spark, "silver_reject_quarantine")
    envelope = bronze(spark, data_dir, for_parsing=True)
    path = f"{run}/quarantine"
    for spec in SHAPES:
        quarantine_form(refine(envelope, spec)).write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*TYPED_QUARANTINE_COLUMNS)


def _rebuild(spark: SparkSession, envelope: DataFrame, specs, run: str, clock) -> DataFrame:
    frames = []
    for spec in specs:
        table = _create_empty(spark, spec, f"{run}/{spec.table}")
        load_kind(spark, envelope, spec, table, quarantine_dir=f"{run}/quarantine/{spec.table}",
                  clock=clock)
        frames.append(typed_long(_read_typed(spark, spec, table), spec))
    return union_all(frames)


def silver_backfill_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three typed tables rebuilt from the whole envelope history with one clock."""
    run = run_dir(spark, "silver_backfill_rebuild")
    envelope = bronze(spark, data_dir, for_parsing=True)
    return _rebuild(spark, envelope, SHAPES, run, utc_stamp(RUN_AT))


def triangle_area_two_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles loaded into an empty table keeping the area to two decimals."""
    spec = triangle_with_cents()
    run = run_dir(spark, "triangle_area_two_decimals")
    table = _create_empty(spark, spec, f"{run}/{spec.table}")
    load_kind(spark, bronze(spark, data_dir, for_parsing=True), spec, table,
              quarantine_dir=f"{run}/quarantine/{spec.table}", clock=utc_stamp(RUN_AT))
    return _read_typed(spark, spec, table)


# Separator of the collision-free key; no valid dimension text contains it.
KEY_SEPARATOR = "|"


def silver_dedupe_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per shape (kind, envelope stamp, dimension texts), keyed with a
    separator so 1×11 and 11×1 differ; the row with the smallest event_id wins."""
    run = run_dir(spark, "silver_dedupe_load")
    envelope = bronze(spark, data_dir, for_parsing=True)
    clock = utc_stamp(RUN_AT)
    frames = []
    for spec in SHAPES:
        refined = for_reuse(refine(envelope, spec, clock=clock, sep=KEY_SEPARATOR)).persist()
        quarantine_form(refined).write.mode("append").parquet(f"{run}/quarantine/{spec.table}")
        shapes = dedupe_shapes(refined, spec).select(*spec.columns)
        path = f"{run}/{spec.table}"
        shapes.select(*[F.col(c).cast(spec.measure_type) if c == spec.measure_name else F.col(c)
                        for c in spec.columns]).write.parquet(path)
        refined.unpersist()
        frames.append(typed_long(_read_typed(spark, spec, path), spec))
    return union_all(frames)


def silver_keys_separated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys per kind and envelope date, without and with a separator."""
    envelope = bronze(spark, data_dir, for_parsing=True)
    frames = []
    for spec in SHAPES:
        valid = rows_where(refine(envelope, spec), F.col("reason").isNull())
        texts = [F.col(f"{d}_text") for d in spec.dims]
        frames.append(valid.select(
            F.lit(spec.name).alias("sub_type"),
            utc_date(F.col("bronze_loaded_at")).alias("loaded_date"),
            F.concat(utc_text(F.col("bronze_loaded_at")), *texts).alias("plain"),
            F.struct(F.col("bronze_loaded_at").alias("stamp"),
                     texts[0].alias("dim_a"),
                     (texts[1] if len(texts) > 1 else F.lit(None).cast("string")).alias("dim_b"),
                     ).alias("separated")))
    return union_all(frames).groupBy("sub_type", "loaded_date").agg(
        F.count_distinct("plain").alias("keys_plain"),
        F.count_distinct("separated").alias("keys_separated"))


# --- gold as a table and as a view ---------------------------------------------

def gold_daily_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold kept as a physical table: written once, then after a split load only
    the dates the load touched are recomputed and rewritten."""
    run = run_dir(spark, "gold_daily_materialize")
    tables = {s.table: _open_copy(typed(spark, data_dir, s), f"{run}/{s.table}") for s in SHAPES}
    gold_path = f"{run}/gold_daily_shape_stats"
    refresh_daily_table(spark, tables, gold_path)
    split_load(spark, bronze(spark, data_dir, for_parsing=True), tables, f"{run}/quarantine",
               utc_stamp(RUN_AT))
    # A load stamps every row it appends with its clock, so it touches one date.
    touched = spark.range(1).select(utc_date(utc_stamp(RUN_AT)).alias("day"))
    refresh_daily_table(spark, tables, gold_path, days=touched)
    return spark.read.parquet(gold_path).select("loadedDate", "numberOfShapes", "totalArea")


def gold_view_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily statistics as a view in the gold namespace and read it."""
    tables = {s.table: table_path(data_dir, s.table) for s in SHAPES}
    return spark.table(publish_view(spark, tables, folder=run_dir(spark, "gold_view_publish")))


def shape_kind_onboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hexagons added as a fourth kind by their description alone: their whole
    history is typed on the days it arrived, and the daily statistics are
    published anew over all four kinds."""
    run = run_dir(spark, "shape_kind_onboarding")
    table = _create_empty(spark, HEXAGON, f"{run}/{HEXAGON.table}")
    load_kind(spark, bronze(spark, data_dir, for_parsing=True), HEXAGON, table,
              quarantine_dir=f"{run}/quarantine/{HEXAGON.table}")
    tables = {s.table: table_path(data_dir, s.table) for s in SHAPES} | {HEXAGON.table: table}
    return spark.table(publish_view(spark, tables, specs=(*SHAPES, HEXAGON), folder=run,
                                    view="daily_stats_with_hexagons_vw"))


def bronze_repartition_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the envelope table partitioned by family and kind, then report
    each partition read back: rows and stamp range.

    The folders are named for texts that are never empty, because an empty
    partition value reads back as NULL; the files keep both columns as they are.
    """
    run = run_dir(spark, "bronze_repartition_by_kind")
    path = f"{run}/bronze_event"
    envelope = bronze(spark, data_dir, for_parsing=True)
    folders = envelope.select("*", F.concat(F.lit("family-"), "event_type").alias("family"),
                              F.concat(F.lit("kind-"), "event_sub_type").alias("kind"))
    # Rows of a kind are gathered before the write, and a hot kind is split.
    folders.hint("rebalance", "family", "kind").write.partitionBy("family", "kind").parquet(path)
    stored = spark.read.parquet(path).select(*ENVELOPE_COLUMNS)
    return stored.groupBy("event_type", "event_sub_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("min_loaded_at"),
        F.max("loaded_at").alias("max_loaded_at"))


def custom_subtype_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity family registered as typed kinds (purchases and clicks),
    loaded insert-only on payload id into empty tables, with quarantine."""
    run = run_dir(spark, "custom_subtype_activity")
    envelope = bronze(spark, data_dir, for_parsing=True)
    frames = []
    for kind in activity.KINDS:
        table = _create_empty(spark, kind, f"{run}/{kind.table}")
        load_kind(spark, envelope, kind, table, quarantine_dir=f"{run}/quarantine/{kind.table}",
                  clock=utc_stamp(RUN_AT))
        frames.append(_read_typed(spark, kind, table).select(
            F.lit(kind.name).alias("sub_type"), "id", "event_id", "user_id", "amount", "loaded_at"))
    return union_all(frames)


def sale_lines_onboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines added as an event family by their description alone.

    They reach the envelope table in two deliveries, those shipped before 1999
    first, and a load follows each. The second load inserts only lines whose order
    and line number the first did not store.
    """
    run = run_dir(spark, "sale_lines_onboarding")
    lines = spread(read_table(spark, data_dir, "lineitem"))
    early = F.coalesce(F.col("l_shipdate").cast("date") < F.lit("1999-01-01").cast("date"), F.lit(False))
    table = _create_empty(spark, ORDER_LINE, f"{run}/{ORDER_LINE.table}")
    for number, (chosen, run_at) in enumerate([(early, RUN_AT), (~early, SECOND_RUN_AT)]):
        clock, delivery = utc_stamp(run_at), f"{run}/bronze_event/delivery-{number}"
        order_line_events(lines.where(chosen), clock).write.parquet(delivery)
        load_kind(spark, spark.read.parquet(delivery), ORDER_LINE, table, clock=clock,
                  quarantine_dir=f"{run}/quarantine/{ORDER_LINE.table}")
    return _read_typed(spark, ORDER_LINE, table).select(
        "order_id", "line_no", "price", "discount", "tax", "charge", "ship_date", "loaded_at")


# Query name -> SQL that states its result, for tests: the published view gives
# the gold daily statistics of the typed tables it reads.
RESULT_SQL = {
    "gold_view_publish": GOLD_DAILY_SQL,
}
