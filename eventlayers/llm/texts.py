"""Helpers shared by the operators that read whole texts in Python tasks."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from typing import Any

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from eventlayers.session import setting

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPANS = "array<struct<kind:string,start:int,end:int>>"


def ascii_lower(text: str) -> str:
    """``text`` with A-Z lower-cased and every other character, and so every
    position, left as it is."""
    return text.encode().lower().decode()


def small_batches(spark: SparkSession, size: str = "8m") -> AbstractContextManager[None]:
    """While it lasts, rows go to Python tasks in batches of about ``size``, for
    jobs that keep several Python workers busy on each executor."""
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", size)


def text_column(function: Callable[[str], Any], kind: str) -> Callable[[Column], Column]:
    """A column function that applies ``function`` to each whole text; a null
    text counts as empty. Texts reach Python in Arrow batches that Spark bounds
    by rows and bytes."""
    @F.pandas_udf(kind)
    def values(texts: pd.Series) -> pd.Series:
        return pd.Series([function(t or "") for t in texts], dtype=object)

    return values


def text_struct(function: Callable[[str], tuple], fields: str) -> Callable[[Column], Column]:
    """As :func:`text_column`, for a function that returns one value for each
    field of a struct."""
    kind = StructType.fromDDL(fields)

    @F.pandas_udf(kind)
    def rows(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([function(t or "") for t in texts], columns=kind.names, dtype=object)

    return rows


def span_text(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of each span, comma-joined, by start and then by the
    order of ``kinds``."""
    order = F.array(*map(F.lit, kinds))
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"], F.array_position(order, s["kind"]).alias("rank"), s["end"], s["kind"]))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def redacted(text: str | None, found: Any) -> str | None:
    """``text`` with its spans replaced by ``[KIND]``; overlapping spans are
    replaced once, named for the first. A null text stays null."""
    if text is None or found is None or not len(found):
        return text
    out, at = [], 0
    for span in sorted(found, key=lambda s: (s["start"], s["end"])):
        if span["start"] >= at:
            out += [text[at:span["start"]], f"[{span['kind'].upper()}]"]
        at = max(at, span["end"])
    return "".join(out) + text[at:]


@F.pandas_udf(StringType())
def redact(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """:func:`redacted` for each text and its spans."""
    return pd.Series([redacted(t, s) for t, s in zip(texts, spans)], dtype=object)
