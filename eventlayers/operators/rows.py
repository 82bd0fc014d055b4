"""Row selection on computed columns.

A ``where`` on a column computed by an earlier ``select`` is pushed below that
``select``, and Catalyst substitutes the column's whole expression into the
condition once per reference. For the validation reason, which depends on the
parsed payload through several steps, that re-parses each payload many times
(about five times slower at scale). Selecting rows with a generator instead
keeps the condition above the projection, so every expression runs once per
row and the plan stays in one whole-stage-codegen stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(frame: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``frame`` for which ``condition`` is true, evaluated after the
    columns of ``frame`` are computed."""
    marker = "_selected"
    return (frame.select("*", F.explode(F.when(condition, F.array(F.lit(True)))).alias(marker))
            .drop(marker))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Rows of every frame, columns matched by name (a UNION ALL)."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
