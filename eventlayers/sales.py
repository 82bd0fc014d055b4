"""Lines of orders as a third event family of the envelope table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlayers.operators.bronze import envelope_from_columns
from eventlayers.spec import SubtypeSpec

FAMILY = "sale"


def charge(order_id: Column, line_no: Column, price: Column, discount: Column, tax: Column,
           ship_date: Column) -> Column:
    """price × (1 − discount) × (1 + tax), exact until it is rounded half away from
    zero to cents."""
    return F.round(price * (F.lit(1) - discount) * (F.lit(1) + tax), 2)


# An order and the number of its line identify a row.
ORDER_LINE = SubtypeSpec(
    FAMILY, "order_line", ("order_id", "line_no", "price", "discount", "tax", "ship_date"),
    charge, "decimal(14,2)", 10**12, measure_name="charge", key=("order_id", "line_no"),
    types=("bigint", "int", "decimal(12,2)", "decimal(4,2)", "decimal(4,2)", "date"))


def order_line_events(lines: DataFrame, clock: Column) -> DataFrame:
    """One envelope row for each order line, stamped with ``clock``. Missing values
    are left out of the payload, which typing then rejects."""
    records = lines.select(
        F.lit(ORDER_LINE.name).alias("type"), F.col("l_orderkey").alias("order_id"),
        F.col("l_linenumber").alias("line_no"), F.col("l_extendedprice").alias("price"),
        F.col("l_discount").alias("discount"), F.col("l_tax").alias("tax"),
        F.col("l_shipdate").cast("date").alias("ship_date"))
    return envelope_from_columns(records, "type", clock, family=FAMILY)
