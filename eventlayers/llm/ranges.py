"""Global order without a global sort in one task.

Rows are dealt over ranges of the order, and each range is worked on alone. The
little that a range must know of those before it (a total, a last row) is
gathered as one row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlayers.session import shared_root

RANGE = "_range"


def in_ranges(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with a column ``_range`` that numbers their range in ``order``.

    The result is kept in the shared checkpoint folder: a lost executor can't
    move the borders between two reads. Ranges hold about as many rows each if
    the columns of ``order`` together tell rows apart.
    """
    shared_root(rows.sparkSession)
    return rows.repartitionByRange(*order).withColumn(RANGE, F.spark_partition_id()).checkpoint()


def running(ranged: DataFrame, order: list[str], values: dict[str, Column]) -> tuple[DataFrame, dict[str, str]]:
    """``ranged`` with, for each name in ``values``, the sum of that value over
    all earlier rows of ``order``; and the totals under the same names, as one
    row in the second result's ``totals`` frame."""
    within = Window.partitionBy(RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(RANGE).agg(*[F.sum(v).alias(f"_{n}_sum") for n, v in values.items()])
    offsets = sums.select(RANGE, *[F.coalesce(F.sum(f"_{n}_sum").over(before), F.lit(0)).alias(f"_{n}_before")
                                   for n in values])
    summed = ranged.select("*", *[(F.sum(v).over(within) - v).alias(f"_{n}_within") for n, v in values.items()])
    placed = summed.join(F.broadcast(offsets), RANGE)
    for n in values:
        placed = placed.withColumn(n, F.col(f"_{n}_within") + F.col(f"_{n}_before"))
    totals = sums.agg(*[F.sum(f"_{n}_sum").alias(n) for n in values])
    return placed.drop(*[f"_{n}_{part}" for n in values for part in ("within", "before")]), totals
