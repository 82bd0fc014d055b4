"""Bronze layer: landed JSON lines to the multiplexed envelope table.

Every line is parsed once into a variant. A valid line (a JSON object, no key
given twice at any level, a string ``type``) becomes one event; every other
line is set aside with the first reason that applies. The same transform serves
batch and streaming input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlayers.functions.keys import hash_key
from eventlayers.functions.payload import canonical, envelope_reason, event_kind, parse
from eventlayers.functions.time import utc_text
from eventlayers.operators.rows import rows_where
from eventlayers.sources.tables import ENVELOPE_COLUMNS

QUARANTINE_COLUMNS = ["file_path", "line_no", "line", "arrived_at", "reason"]


def checked_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``_v`` (parsed payload) and ``reason`` (NULL for a valid event)."""
    parsed = lines.withColumn("_v", parse(line_col))
    return parsed.withColumn("reason", envelope_reason(F.col(line_col), F.col("_v")))


def event_id(loaded_at: Column, sub_type: Column, value: Column) -> Column:
    """MD5 of the stamp as UTC text, the kind and the payload, no separator."""
    return hash_key(utc_text(loaded_at), sub_type, value)


def envelope(checked: DataFrame, clock: Column, family: str = "shape", keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid checked lines as envelope rows stamped with ``clock``, followed by
    the ``keep`` columns of their lines."""
    events = rows_where(checked, F.col("reason").isNull()).select(
        F.lit(family).alias("event_type"),
        event_kind("_v").alias("event_sub_type"),
        canonical("_v").alias("value"),
        clock.alias("loaded_at"), *keep,
    )
    return events.select(
        event_id(F.col("loaded_at"), F.col("event_sub_type"), F.col("value")).alias("event_id"),
        *ENVELOPE_COLUMNS[1:], *keep)


def envelope_from_columns(records: DataFrame, discriminator: str, clock: Column,
                          payload: list[str] | None = None, family: str = "shape") -> DataFrame:
    """Envelope rows from typed records, such as a stream with a schema.

    The ``payload`` columns (all columns by default), the discriminator among
    them, are packed as compact JSON with keys sorted at every level; NULL
    members are left out. Records whose discriminator is NULL are not events
    and are dropped here.
    """
    names = sorted(payload if payload is not None else records.columns)
    packed = F.to_json(F.struct(*[F.col(c) for c in names]))
    events = records.where(F.col(discriminator).isNotNull()).select(
        F.lit(family).alias("event_type"),
        F.col(discriminator).cast("string").alias("event_sub_type"),
        canonical(parse(packed)).alias("value"),
        clock.alias("loaded_at"))
    return events.select(
        event_id(F.col("loaded_at"), F.col("event_sub_type"), F.col("value")).alias("event_id"),
        *ENVELOPE_COLUMNS[1:])


def envelope_with_reason(checked: DataFrame, clock: Column, family: str = "shape",
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """Every checked line as an envelope row plus its ``envelope_reason`` and
    the ``keep`` columns; invalid lines keep NULL payload columns. For one-pass
    accounting of all lines, valid or not."""
    rows = checked.select(
        F.lit(family).alias("event_type"),
        event_kind("_v").alias("event_sub_type"),
        canonical("_v").alias("value"),
        clock.alias("loaded_at"),
        F.col("reason").alias("envelope_reason"), *keep)
    return rows.select(
        event_id(F.col("loaded_at"), F.col("event_sub_type"), F.col("value")).alias("event_id"),
        *ENVELOPE_COLUMNS[1:], "envelope_reason", *keep)


def rejected(checked: DataFrame) -> DataFrame:
    """Lines that are not valid events, with their raw text and reason."""
    return rows_where(checked, F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
