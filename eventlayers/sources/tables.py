"""Readers for the stored tables of each layer.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Readers select the declared column order, so that Catalyst prunes every other
column at the scan and later unions line up by name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlayers.operators.rows import union_all
from eventlayers.shapes import SHAPES
from eventlayers.spec import SubtypeSpec

ENVELOPE_COLUMNS = ["event_id", "event_type", "event_sub_type", "value", "loaded_at"]
LANDING_COLUMNS = ["file_path", "line_no", "line", "arrived_at"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread(frame: DataFrame) -> DataFrame:
    """Spread a small input over every core before CPU-heavy per-row work.

    Parsing JSON costs far more than reading it, but a small table often scans
    as one split (one Parquet row group), which would leave all parsing to one
    task. When the scan has fewer splits than the default parallelism, rows are
    dealt round-robin to that many partitions. A large input already scans in
    at least that many splits and is left as it is, with no shuffle.
    """
    try:
        target = frame.sparkSession.sparkContext.defaultParallelism
        splits = frame.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (remote clients) keep the scan as it is.
        return frame
    return frame.repartition(target) if splits < target else frame


def bronze(spark: SparkSession, data_dir: str, for_parsing: bool = False) -> DataFrame:
    """The envelope table; ``for_parsing`` spreads it over the cluster for jobs
    that parse every payload (filters are still pushed to the scan)."""
    rows = read_table(spark, data_dir, "bronze_event").select(*ENVELOPE_COLUMNS)
    return spread(rows) if for_parsing else rows


def landing(spark: SparkSession, data_dir: str, for_parsing: bool = False) -> DataFrame:
    """The landing feed, one row per text line of a landed file;
    ``for_parsing`` spreads it over the cluster for jobs that parse every line."""
    rows = read_table(spark, data_dir, "landing_lines").select(*LANDING_COLUMNS)
    return spread(rows) if for_parsing else rows


def typed(spark: SparkSession, data_dir: str, spec: SubtypeSpec) -> DataFrame:
    """One stored typed table, in its declared column order."""
    return read_table(spark, data_dir, spec.table).select(*spec.columns)


def typed_long(frame: DataFrame, spec: SubtypeSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """A typed table in the common long form shared by all kinds: sub_type,
    shape_key, event_id, dim_a, dim_b, area decimal(12,2), loaded_at, and the
    ``keep`` columns. Kinds with more than two dimensions have no such form."""
    if len(spec.dims) > 2:
        raise ValueError(f"{spec.name} has more than two dimensions")
    dims = [F.col(d).cast("int") for d in spec.dims]
    dim_b = dims[1] if len(dims) > 1 else F.lit(None).cast("int")
    return frame.select(
        F.lit(spec.name).alias("sub_type"),
        F.col(spec.key_column).alias("shape_key"),
        "event_id",
        dims[0].alias("dim_a"),
        dim_b.alias("dim_b"),
        F.col(spec.measure_name).cast("decimal(12,2)").alias("area"),
        "loaded_at", *keep,
    )


def all_typed(spark: SparkSession, data_dir: str,
              specs: Iterable[SubtypeSpec] = SHAPES) -> DataFrame:
    """Every stored typed row of the given kinds, in the common long form."""
    frames = [typed_long(typed(spark, data_dir, s), s) for s in specs]
    return union_all(frames)
