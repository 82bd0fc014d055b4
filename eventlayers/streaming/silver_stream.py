"""Incremental silver split: the envelope table read as a stream.

Each micro-batch is split by kind, and its valid rows become a part of their own
of each typed table, named for the micro-batch. An envelope row reaches the stream
once, so every valid row is stored once, repeats included, wherever micro-batches
begin and end. A replayed micro-batch replaces its own parts and changes nothing
else. The typed tables must be owned by the stream.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlayers.functions.time import utc_date
from eventlayers.operators.gold import refresh_daily_table
from eventlayers.operators.rows import union_all
from eventlayers.operators.silver import for_reuse, quarantine_form, refine, stored_form
from eventlayers.shapes import SHAPES
from eventlayers.sources.tables import ENVELOPE_COLUMNS, typed_long
from eventlayers.streaming.state import read_batches, write_batch

ENVELOPE_SCHEMA = ("event_id string, event_type string, event_sub_type string, value string, "
                   "loaded_at timestamp")


def envelope_stream(spark: SparkSession, bronze_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The envelope table at ``bronze_dir`` as a stream."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(bronze_dir).select(*ENVELOPE_COLUMNS)


def type_batch(batch: DataFrame, batch_id: int, tables_root: str, quarantine_dir: str, specs=SHAPES,
               gold_path: str | None = None) -> None:
    """Store one micro-batch's valid rows of each kind and set the others aside.

    With ``gold_path``, the daily statistics of the days that it touches are
    recomputed from the typed tables as they then stand.
    """
    spark = batch.sparkSession
    kinds = [(F.col("event_type") == s.family) & (F.col("event_sub_type") == s.name) for s in specs]
    batch = batch.where(reduce(or_, kinds)).persist()
    try:
        for spec in specs:
            refined = for_reuse(refine(batch, spec)).persist()
            write_batch(stored_form(refined, spec), f"{tables_root}/{spec.table}", batch_id)
            write_batch(quarantine_form(refined), f"{quarantine_dir}/table={spec.table}", batch_id)
            refined.unpersist()
        if gold_path is not None:
            tables = {s.table: f"{tables_root}/{s.table}" for s in specs}
            days = batch.select(utc_date("loaded_at").alias("day")).distinct()
            refresh_daily_table(spark, tables, gold_path, days=days, specs=specs)
    finally:
        batch.unpersist()


def start_silver_stream(spark: SparkSession, bronze_dir: str, tables_root: str,
                        quarantine_dir: str, checkpoint_dir: str, specs=SHAPES,
                        available_now: bool = False, gold_path: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the incremental split of the envelope table at ``bronze_dir``.

    With ``gold_path``, the gold table there is kept current: after each
    micro-batch the days it touched are recomputed from the typed tables and
    their partitions replaced. ``max_files_per_trigger`` bounds a micro-batch,
    so that a first run over a long history takes it in steps.
    """
    def split(batch: DataFrame, batch_id: int) -> None:
        type_batch(batch, batch_id, tables_root, quarantine_dir, specs, gold_path)

    events = envelope_stream(spark, bronze_dir, max_files_per_trigger)
    writer = events.writeStream.foreachBatch(split).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_typed_long(spark: SparkSession, tables_root: str, specs=SHAPES) -> DataFrame:
    """All typed tables under ``tables_root`` in the common long form; a stream
    without a micro-batch so far has no rows."""
    frames = []
    for spec in specs:
        stored = read_batches(spark, f"{tables_root}/{spec.table}")
        rows = spark.createDataFrame([], spec.ddl()) if stored is None else stored.select(*spec.columns)
        frames.append(typed_long(rows, spec))
    return union_all(frames)
