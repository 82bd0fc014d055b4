"""Quarantined lines and rows validated again after a change of rules.

Two rules are eased. Where an object gives a key twice, the last value counts. A
dimension may have a fraction, which is cut off, and areas may be as large as 10^16.
What now passes is written with the layer that had refused it and the old reason;
the stored tables stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlayers.functions.payload import envelope_reason, int32, parse, without_fraction
from eventlayers.operators.rows import rows_where, union_all
from eventlayers.operators.silver import refine
from eventlayers.plans.feed import bronze_reject_quarantine
from eventlayers.plans.loads import silver_reject_quarantine
from eventlayers.session import run_dir
from eventlayers.shapes import FAMILY, SHAPES

LARGEST_AREA = 10 ** 16


@contextmanager
def last_key_counts(spark: SparkSession) -> Iterator[None]:
    """While it lasts, JSON that is parsed may give a key twice; the last value counts."""
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def loadable_lines(lines: DataFrame) -> DataFrame:
    """Quarantined feed lines that are events now: ``old_reason`` and ``payload``.
    Read it while :func:`last_key_counts` lasts."""
    parsed = lines.select(F.col("reason").alias("old_reason"), F.col("line").alias("payload"), parse("line").alias("_v"))
    checked = parsed.withColumn("reason", envelope_reason("payload", "_v"))
    return rows_where(checked, F.col("reason").isNull()).select("old_reason", "payload")


def loadable_rows(rows: DataFrame, specs=SHAPES) -> DataFrame:
    """Quarantined envelope rows that can be typed now: ``old_reason`` and ``payload``."""
    events = rows.select("event_id", F.lit(FAMILY).alias("event_type"), "event_sub_type", "value", "loaded_at",
                         F.col("reason").alias("old_reason"))
    frames = []
    for spec in specs:
        eased = replace(spec, measure_limit=LARGEST_AREA)
        refined = refine(events, eased, keep=("old_reason",), number=lambda text: int32(without_fraction(text)))
        frames.append(rows_where(refined, F.col("reason").isNull()).select("old_reason", F.col("value").alias("payload")))
    return union_all(frames)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per layer and old reason, how many rows were set aside and how many of them
    would load under the eased rules."""
    run = run_dir(spark, "quarantine_replay")
    path = f"{run}/loadable"
    lines, rows = bronze_reject_quarantine(spark, data_dir), silver_reject_quarantine(spark, data_dir)
    with last_key_counts(spark):
        loadable_lines(lines).write.parquet(f"{path}/layer=bronze")
    loadable_rows(rows).write.parquet(f"{path}/layer=silver")
    aside = union_all([frame.select(F.lit(layer).alias("layer"), "reason")
                       for layer, frame in (("bronze", lines), ("silver", rows))])
    quarantined = aside.groupBy("layer", "reason").agg(F.count(F.lit(1)).alias("quarantined_rows"))
    now = (spark.read.parquet(path).groupBy("layer", F.col("old_reason").alias("reason"))
           .agg(F.count(F.lit(1)).alias("loadable_rows")))
    return quarantined.join(now, ["layer", "reason"], "left").select(
        "layer", "reason", "quarantined_rows", F.coalesce("loadable_rows", F.lit(0)).cast("bigint").alias("loadable_rows"))
