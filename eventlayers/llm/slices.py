"""Tables of queries taken in slices that every task can hold."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlayers.session import shared_root


def numbered(queries: DataFrame) -> DataFrame:
    """``queries`` with a lasting ``number`` for each row, repeated rows included."""
    shared_root(queries.sparkSession)
    return queries.withColumn("number", F.monotonically_increasing_id()).checkpoint()


def in_slices(queries: DataFrame, size: Column, limit: int) -> Iterator[pa.Table]:
    """All rows of numbered ``queries``, dealt at random into as many slices as
    it takes for the ``size`` of their rows to add up to about ``limit`` each."""
    total = queries.agg(F.sum(size)).first()[0] or 0
    slices = max(1, math.ceil(total / limit))
    for part in range(slices):
        yield queries.where(F.pmod(F.xxhash64("number"), F.lit(slices)) == part).toArrow()
