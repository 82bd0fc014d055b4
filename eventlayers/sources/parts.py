"""Tables whose rows lie in parts, one folder for each write.

A part is written out of sight and appears by one renaming, so readers see a load
wholly or not at all. What a broken-off write leaves behind is never read, and the
next run writes the part anew. Tables of the session catalog are kept the same way.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

# Reads the files of all parts, and no column from the names of their folders.
ALL_PARTS = {"recursiveFileLookup": "true"}
# Folders that begin with an underscore are skipped by readers.
INCOMING = "_incoming"


def read_parts(spark: SparkSession, folder: str, ddl: str) -> DataFrame:
    """All rows of the table at ``folder``, with the columns that ``ddl`` declares."""
    return spark.read.options(**ALL_PARTS).schema(ddl).parquet(folder)


def stage_part(rows: DataFrame, folder: str) -> str:
    """Write ``rows`` as a part that readers of the table at ``folder`` don't see yet."""
    staged = f"{folder}/{INCOMING}/load-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(staged)
    return staged


def add_part(rows: DataFrame, folder: str) -> None:
    """Add ``rows`` to the table at ``folder`` as one part."""
    spark, staged = rows.sparkSession, stage_part(rows, folder)
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(staged).getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.rename(path(staged), path(f"{folder}/{staged.rpartition('/')[2]}")):
        raise OSError(f"could not move {staged} into its table")


def create_table(spark: SparkSession, name: str, ddl: str, path: str | None = None) -> None:
    """Create the named table unless it exists: at ``path``, or below its namespace."""
    where = ""
    if path is not None:
        spark.createDataFrame([], ddl).write.mode("ignore").parquet(path)
        where = f" LOCATION '{path}'"
    options = ", ".join(f"'{key}' '{value}'" for key, value in ALL_PARTS.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet OPTIONS ({options}){where}")


def location(spark: SparkSession, name: str) -> str:
    """The folder of a named table."""
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0])["location"]


def replace_rows(rows: DataFrame, name: str) -> None:
    """Give the named table ``rows`` instead of its own, which they may derive from.

    They are written to a new folder, and then the table points there. Until then it
    reads as before; the old folder stays for readers that have begun.
    """
    spark = rows.sparkSession
    folder = f"{location(spark, name).rpartition('/')[0]}/{name.rpartition('.')[2]}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(folder)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)
