"""A second event family multiplexed into the same envelope table.

Activity events (family ``activity``) carry a payload ``id`` (64-bit integer,
the natural key), ``user_id`` (64-bit integer) and ``amount`` (a number, kept to
two decimals). Unlike the dimensions of shapes these must be JSON numbers.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlayers.operators.rows import union_all
from eventlayers.operators.silver import refine
from eventlayers.spec import SubtypeSpec

FAMILY = "activity"


def activity_kind(name: str) -> SubtypeSpec:
    """The description of one kind of activity."""
    return SubtypeSpec(FAMILY, name, ("id", "user_id", "amount"), table=f"activity_{name}",
                       types=("bigint", "bigint", "decimal(10,2)"), key=("id",))


# Kinds of the activity family that have typed tables; others (refunds) stay unrouted.
KINDS = (activity_kind("purchase"), activity_kind("click"))


def refine_activity(envelope: DataFrame, kinds: Iterable[SubtypeSpec] = KINDS,
                    clock: Column | None = None) -> DataFrame:
    """Typed candidates of all given kinds, valid or not, with their ``sub_type``."""
    return union_all([refine(envelope, kind, clock=clock).withColumn("sub_type", F.col("event_sub_type"))
                      for kind in kinds])
