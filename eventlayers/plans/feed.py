"""Jobs over the landing feed: one row per text line of a landed file.

The envelope check (:func:`eventlayers.operators.bronze.checked_lines`) parses
every line once. A file's clock is its arrival time, so a batch over the whole
feed gives the same envelope rows as the stream that ingests it file by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlayers.functions.payload import MISSING_TYPE, variant_kind
from eventlayers.functions.time import utc_date
from eventlayers.operators.bronze import checked_lines, envelope, envelope_with_reason, rejected
from eventlayers.operators.gold import gold_daily
from eventlayers.operators.joins import join_small
from eventlayers.operators.rows import rows_where, union_all
from eventlayers.operators.schema_evolution import KINDS, evolving_envelope, widest_type
from eventlayers.operators.silver import load_kind, refine_all
from eventlayers.session import run_dir
from eventlayers.shapes import SHAPES
from eventlayers.sources.parts import read_parts
from eventlayers.sources.tables import ENVELOPE_COLUMNS, landing, typed_long

# Outcomes of a landed line, in the order a line meets them.
REJECTED_BRONZE = "rejected_bronze"
UNROUTED = "unrouted"
REJECTED_SILVER = "rejected_silver"
LOADED = "loaded"


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    return checked_lines(landing(spark, data_dir, for_parsing=True))


def _arrival_envelope(checked: DataFrame) -> DataFrame:
    """Envelope rows of valid lines, stamped with their file's arrival time."""
    return envelope(checked, clock=F.col("arrived_at"))


def ingest_batch(checked: DataFrame, bronze_dir: str, quarantine_dir: str) -> None:
    """Write valid lines to the envelope table and the others to quarantine.

    The lines are read and parsed once per output rather than cached: a second
    parse costs less than spilling every parsed payload.
    """
    _arrival_envelope(checked).write.mode("append").parquet(bronze_dir)
    rejected(checked).write.mode("append").parquet(quarantine_dir)


def bronze_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines that are not valid events, with raw text and the first
    reason, written to a quarantine table and read back."""
    path = f"{run_dir(spark, 'bronze_reject_quarantine')}/quarantine"
    rejected(_checked(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def bronze_batch_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole landing feed loaded in one batch into an empty envelope table."""
    run = run_dir(spark, "bronze_batch_backfill")
    ingest_batch(_checked(spark, data_dir), f"{run}/bronze_event", f"{run}/quarantine")
    return spark.read.parquet(f"{run}/bronze_event").select(*ENVELOPE_COLUMNS)


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed line: arrived_date, layer ('bronze', 'silver' or NULL), reason
    and outcome, in one pass: each line is parsed once and checked at both
    layers in the same projection."""
    rows = envelope_with_reason(_checked(spark, data_dir), F.col("arrived_at"))
    typed = refine_all(rows, SHAPES, keep=("envelope_reason",))
    outcome = (F.when(F.col("envelope_reason").isNotNull(), F.lit(REJECTED_BRONZE))
               .when(F.col("sub_type").isNull(), F.lit(UNROUTED))
               .when(F.col("reason").isNotNull(), F.lit(REJECTED_SILVER))
               .otherwise(F.lit(LOADED)))
    layer = (F.when(F.col("envelope_reason").isNotNull(), F.lit("bronze"))
             .when(F.col("reason").isNotNull(), F.lit("silver")))
    return typed.select(
        utc_date(F.col("bronze_loaded_at")).alias("arrived_date"),
        layer.alias("layer"),
        F.coalesce("envelope_reason", "reason").alias("reason"),
        outcome.alias("outcome"))


def feed_outcome_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per arrival date and outcome: loaded, rejected at the envelope,
    rejected at typing, or of an unrouted kind. Per date they sum to the lines."""
    return _outcomes(spark, data_dir).groupBy("arrived_date", "outcome").agg(
        F.count(F.lit(1)).alias("lines"))


def rejection_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per arrival date, layer and reason."""
    return (rows_where(_outcomes(spark, data_dir), F.col("layer").isNotNull())
            .groupBy("arrived_date", "layer", "reason").agg(F.count(F.lit(1)).alias("lines")))


# --- payload schema ----------------------------------------------------------

def _members(checked: DataFrame) -> DataFrame:
    """Top-level members of lines that are JSON objects without repeated keys:
    one row per (line, member) with the member's name and value."""
    known = F.coalesce(F.col("reason") == MISSING_TYPE, F.lit(True))
    return rows_where(checked, known).select(
        "*", F.explode(F.try_variant_get("_v", "$", "map<string,variant>")).alias("field", "member"))


def _widen(stats: DataFrame) -> DataFrame:
    """Field name, widest type and lines from per-kind flags."""
    return stats.select("field", widest_type({k: F.col(f"has_{k}") for k in KINDS})
                        .alias("data_type"), "lines")


def field_stats(checked: DataFrame) -> DataFrame:
    """Per top-level field: lines carrying it and which JSON kinds its values take."""
    members = _members(checked).select("field", variant_kind(F.col("member")).alias("kind"))
    flags = [F.max(F.col("kind") == k).alias(f"has_{k}") for k in KINDS]
    return members.groupBy("field").agg(F.count(F.lit(1)).alias("lines"), *flags)


def infer_feed_schema(spark: SparkSession, checked: DataFrame, schema_dir: str) -> DataFrame:
    """Add this batch's field statistics to the schema location and return the
    schema widened over every batch recorded there.

    Each run appends its own statistics, so the location is never rewritten
    while it is read, and a later run widens over earlier ones.
    """
    field_stats(checked).write.mode("append").parquet(schema_dir)
    stored = spark.read.parquet(schema_dir)
    merged = stored.groupBy("field").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        *[F.max(f"has_{k}").alias(f"has_{k}") for k in KINDS])
    return _widen(merged)


def feed_schema_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload schema of the whole feed: each top-level field, its widest type
    and how many lines carry it, saved at a schema location."""
    schema_dir = f"{run_dir(spark, 'feed_schema_infer')}/schema"
    return infer_feed_schema(spark, _checked(spark, data_dir), schema_dir)


def landing_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each payload field first and last appeared per kind, over valid events."""
    checked = rows_where(_checked(spark, data_dir), F.col("reason").isNull())
    members = _members(checked.withColumn("sub_type", F.try_variant_get("_v", "$.type", "string")))
    return (members.where(F.col("field") != "type")
            .groupBy("sub_type", "field").agg(
                F.min("arrived_at").alias("first_arrived_at"),
                F.max("arrived_at").alias("last_arrived_at"),
                F.count(F.lit(1)).alias("lines")))


# --- files -------------------------------------------------------------------

_FOLDER_DAY_TEXT = r"landing/shapes/(\d{4}/\d{2}/\d{2})/"


def folder_date(path: Column) -> Column:
    """The day a landed file's folder names (``.../YYYY/MM/DD/``); NULL when
    the path has no such folder or it names no real day."""
    text = F.regexp_extract(path, _FOLDER_DAY_TEXT, 1)
    return F.try_to_timestamp(text, F.lit("yyyy/MM/dd")).cast("date")


def late_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that arrived after the day their folder names."""
    files = landing(spark, data_dir).groupBy("file_path").agg(
        F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("lines"))
    out = files.select(
        "file_path",
        folder_date(F.col("file_path")).alias("folder_date"),
        utc_date(F.col("arrived_at")).alias("arrived_date"), "lines")
    out = out.withColumn("days_late", F.datediff("arrived_date", "folder_date").cast("int"))
    return out.where(F.col("days_late") >= 1).select(
        "file_path", "folder_date", "arrived_date", "days_late", "lines")


def landing_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, bytes, valid events and distinct kinds."""
    checked = _checked(spark, data_dir)
    kind = F.when(F.col("reason").isNull(), F.try_variant_get("_v", "$.type", "string"))
    return checked.groupBy("file_path").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line")).cast("bigint").alias("bytes"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_lines"),
        F.count_distinct(kind).alias("distinct_types"))


def _content_fingerprint(lines: DataFrame) -> DataFrame:
    """Per file: line count and two independent order-free sums of 64-bit line
    hashes (each line hashed with its number). Sums aggregate partially, so no
    task ever holds a whole file."""
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.col("line"), F.lit("#"), F.col("line_no")).cast("decimal(38,0)")
    return lines.groupBy("file_path").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(h1).alias("fp1"), F.sum(h2).alias("fp2"))


def equal_files(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """The ``candidates`` (file_path, original_path, lines) with the same text as
    their original on every line."""
    # Only lines of candidate copies and of their originals are compared; the
    # candidate list is small next to the feed, so it is broadcast once a count
    # proves it, and the feed's other lines are dropped without a shuffle.
    copy_lines = join_small(lines.select("file_path", "line_no", "line"),
                            candidates.select("file_path", "original_path"), "file_path")
    wanted = candidates.select(F.col("original_path").alias("file_path")).distinct()
    orig_lines = join_small(lines, wanted, "file_path", "left_semi").select(
        F.col("file_path").alias("original_path"), "line_no", F.col("line").alias("original_line"))
    equal = (copy_lines.join(orig_lines, ["original_path", "line_no"], "inner")
             .where(F.col("line") == F.col("original_line"))
             .groupBy("file_path").agg(F.count(F.lit(1)).alias("equal_lines")))
    return candidates.join(equal, "file_path", "inner").where(
        F.col("equal_lines") == F.col("lines"))


def duplicate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose content repeats an earlier file exactly, with that original.

    Files are grouped by a 128-bit content fingerprint; the original of a group
    is the earliest arrival (then the smaller path). Every candidate is then
    confirmed line by line against its original, so a hash collision can never
    report a false copy.
    """
    lines = landing(spark, data_dir)
    files = _content_fingerprint(lines)
    group = ["lines", "fp1", "fp2"]
    originals = files.groupBy(*group).agg(
        F.min(F.struct("arrived_at", "file_path")).getField("file_path").alias("original_path"),
        F.count(F.lit(1)).alias("copies"))
    candidates = (files.join(originals.where(F.col("copies") > 1), group, "inner")
                  .where(F.col("file_path") != F.col("original_path"))
                  .select("file_path", "original_path", "lines", "arrived_at"))
    # The candidate list is small and used several times below: written once,
    # it is computed once and later steps do not reach back to the feed scan.
    stored = f"{run_dir(spark, 'duplicate_landing_files')}/candidates"
    candidates.write.parquet(stored)
    candidates = spark.read.parquet(stored)
    return equal_files(lines, candidates).select("file_path", "original_path", "lines", "arrived_at")


# --- end to end --------------------------------------------------------------

def feed_to_gold(spark: SparkSession, lines: DataFrame, run: str) -> DataFrame:
    """Landing lines to envelope, typed tables and daily statistics in one batch.

    Events are stamped with their file's arrival; typed rows keep the envelope
    stamp; the gold statistics are written as a table and returned.
    """
    bronze_dir = f"{run}/bronze_event"
    ingest_batch(checked_lines(lines), bronze_dir, f"{run}/quarantine/bronze_event")
    stored = spark.read.parquet(bronze_dir)
    frames = []
    for spec in SHAPES:
        table = f"{run}/{spec.table}"
        spark.createDataFrame([], spec.ddl()).write.parquet(table)
        load_kind(spark, stored, spec, table, quarantine_dir=f"{run}/quarantine/{spec.table}")
        frames.append(typed_long(read_parts(spark, table, spec.ddl()), spec))
    rows = union_all(frames)
    gold_path = f"{run}/gold_daily_shape_stats"
    gold_daily(rows).write.partitionBy("loadedDate").parquet(gold_path)
    return spark.read.parquet(gold_path).select("loadedDate", "numberOfShapes", "totalArea")


def feed_to_gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end over the whole landing feed, dated by arrival."""
    return feed_to_gold(spark, landing(spark, data_dir, for_parsing=True),
                        run_dir(spark, "feed_to_gold_daily"))



def bronze_ingest_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed ingested with a remembered schema that evolves in arrival order:
    each payload is re-serialized through the schema known when its file
    arrived, and the schema timeline is kept at a schema location."""
    run = run_dir(spark, "bronze_ingest_inferred_schema")
    checked = _checked(spark, data_dir)
    events = evolving_envelope(spark, checked, f"{run}/schema")
    events.write.parquet(f"{run}/bronze_event")
    rejected(checked).write.parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/bronze_event").select(*ENVELOPE_COLUMNS)


def gold_by_sent_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily shape statistics of the landing feed dated by the day the sender
    meant (the landing folder's day), so late files count on their day.

    Lines are checked and typed in one pass as the feed's envelope and typed
    loads would: stamp = arrival, key = MD5 of stamp text and dimension texts.
    Per kind and sent day: distinct keys and summed area; every kind's row is
    kept (no collapsing of ties); summed per day.
    """
    lines = landing(spark, data_dir, for_parsing=True).withColumn(
        "sent_date", folder_date(F.col("file_path")))
    rows = envelope_with_reason(checked_lines(lines), F.col("arrived_at"), keep=("sent_date",))
    typed = refine_all(rows, SHAPES, keep=("sent_date",))
    valid = rows_where(typed, F.col("sub_type").isNotNull() & F.col("reason").isNull())
    per_kind = valid.groupBy("sent_date", "sub_type").agg(
        F.count_distinct("shape_key").alias("shapes"), F.sum("area").alias("area"))
    return per_kind.groupBy(F.col("sent_date").alias("sentDate")).agg(
        F.sum("shapes").cast("bigint").alias("numberOfShapes"),
        F.sum("area").cast("decimal(32,2)").alias("totalArea"))
