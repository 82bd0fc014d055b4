"""Joins whose small side is broadcast only when it is proven small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every task; beyond it the join shuffles.
BROADCAST_ROWS = 1_000_000


def spread_keys(stored: DataFrame, *keys: str) -> DataFrame:
    """The keys of ``stored`` for a semi or anti join, each with few repeats.

    Distinct keys would arrive already shuffled by key, and Spark then can't
    split a hot key of the other side. Keys made distinct per group of source
    partitions are shuffled once more, for the join, where it can.
    """
    salted = stored.select(*keys, F.pmod(F.spark_partition_id(), F.lit(16)).alias("_salt"))
    return salted.distinct().select(*keys)


def join_small(big: DataFrame, small: DataFrame, on: Column | str | list[str], how: str = "inner",
               max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` when a count shows at
    most ``max_rows`` rows, and letting Spark shuffle both sides otherwise.

    Broadcasting keeps a hot key on the big side from piling into one task.
    """
    rows = small.count()
    right = F.broadcast(small) if rows <= max_rows else small
    return big.join(right, on, how)
