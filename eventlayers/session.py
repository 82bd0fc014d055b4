"""Where jobs keep the tables they write.

Jobs write into a run folder under the shared checkpoint folder that the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a folder of its own, as tests do; a cluster session without it is
refused, because a machine-local folder would be lost with its executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = (spark.conf.get("spark.checkpoint.dir", None)
            or sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir())
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="eventlayers-")
    sc.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """While it lasts, the session has ``value`` for the setting ``name``."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def compile_long_plans(spark: SparkSession) -> None:
    """Keep the code of long expressions, such as the checks of a payload, in methods
    that the JVM compiles: it only interprets those of more than 8000 bytes, which
    Spark's default allows. A limit that the session has set stays."""
    key, default = "spark.sql.codegen.hugeMethodLimit", "65535"
    if spark.conf.get(key) == default:
        spark.conf.set(key, "8000")


def utc_stamp(text: str) -> Column:
    """Timestamp literal for a UTC ``yyyy-MM-dd HH:mm:ss`` text, whatever the
    session time zone."""
    dt = datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    micros = int(dt.timestamp()) * 1_000_000
    return F.timestamp_micros(F.lit(micros))
