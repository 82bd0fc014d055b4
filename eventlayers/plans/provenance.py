"""The landed file and line behind every stored row, and what they make possible.

Envelope and typed rows are stored with the path of their landed file and the number
of their line, in a folder for each day of arrival. Typed rows can so be traced to
the raw text, and a file that should not have been loaded can be taken back: only
the days on which it arrived are rewritten.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlayers.catalog import ENVELOPE_DDL
from eventlayers.functions.time import utc_date
from eventlayers.operators.bronze import checked_lines, envelope, rejected
from eventlayers.operators.gold import GOLD_COLUMNS, refresh_daily_table, replace_days
from eventlayers.operators.joins import join_small
from eventlayers.operators.rows import union_all
from eventlayers.operators.silver import quarantine_form, refine, stored_form
from eventlayers.plans.feed import equal_files
from eventlayers.session import run_dir
from eventlayers.shapes import SHAPES
from eventlayers.sources.tables import landing, typed_long

SOURCE = ("file_path", "line_no")
DAY = "day"
SOURCE_DDL = f"`file_path` STRING, `line_no` INT, `{DAY}` DATE"
# A file that was sent again carries the name of the first one and the number of the try.
RESENT = r"^(.*)-retry[0-9]+(\.json)$"


def _write_by_day(rows: DataFrame, path: str) -> None:
    # Rows of a day are gathered before the write, and a day with many is split.
    (rows.withColumn(DAY, utc_date("loaded_at")).hint("rebalance", DAY)
     .write.partitionBy(DAY).parquet(path))


def read_sourced(spark: SparkSession, path: str, specs=SHAPES) -> DataFrame:
    """The envelope table or a typed table at ``path``, with sources and days."""
    columns = {spec.table: spec.ddl() for spec in specs} | {"bronze_event": ENVELOPE_DDL}
    return spark.read.schema(f"{columns[path.rpartition('/')[2]]}, {SOURCE_DDL}").parquet(path)


def load_feed(spark: SparkSession, lines: DataFrame, root: str, specs=SHAPES) -> dict[str, str]:
    """Load landed lines into empty tables below ``root``, each row with its source.

    Events are stamped with their file's arrival and typed rows keep that stamp.
    Invalid lines and rows are set aside below ``root/quarantine``. Returns the
    folder of each table: the envelope's and one for each kind.
    """
    tables = {name: f"{root}/{name}" for name in ("bronze_event", *[spec.table for spec in specs])}
    checked = checked_lines(lines)
    _write_by_day(envelope(checked, F.col("arrived_at"), keep=SOURCE), tables["bronze_event"])
    rejected(checked).write.parquet(f"{root}/quarantine/bronze_event")
    events = read_sourced(spark, tables["bronze_event"])
    for spec in specs:
        refined = refine(events, spec, keep=SOURCE)
        _write_by_day(stored_form(refined, spec, keep=SOURCE), tables[spec.table])
        quarantine_form(refined).write.parquet(f"{root}/quarantine/{spec.table}")
    return tables


def landed_line_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed file and line of every typed row of the feed. Repeated lines and
    files sent again have rows of their own."""
    tables = load_feed(spark, landing(spark, data_dir, for_parsing=True), run_dir(spark, "landed_line_lineage"))
    frames = []
    for spec in SHAPES:
        frames.append(typed_long(read_sourced(spark, tables[spec.table]), spec, keep=SOURCE))
    return union_all(frames).select(
        "file_path", "line_no", F.col("loaded_at").alias("arrived_at"), "event_id", "sub_type", "shape_key",
        "dim_a", "dim_b", "area")


def resent_files(lines: DataFrame) -> DataFrame:
    """Paths of files that were sent again: named as another try of a landed file,
    with the same text on every line."""
    files = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))
    tries = files.where(F.col("file_path").rlike(RESENT)).withColumn(
        "original_path", F.regexp_replace("file_path", RESENT, "$1$2"))
    firsts = files.select(F.col("file_path").alias("original_path"), "lines")
    return equal_files(lines, tries.join(firsts, ["original_path", "lines"])).select("file_path")


def withdraw_files(spark: SparkSession, tables: dict[str, str], files: DataFrame, specs=SHAPES) -> list[date]:
    """Remove the rows that came from ``files`` (``file_path``) and return the days
    that lost some. Rows of other files stay, even if equal. Running it again
    changes nothing, so a run that broke off is repeated."""
    touched: set[date] = set()
    for path in tables.values():
        stored = read_sourced(spark, path, specs)
        lost = join_small(stored.select("file_path", DAY), files, "file_path", "left_semi")
        days = [row[DAY] for row in lost.select(DAY).distinct().collect()]
        if days:
            kept = join_small(stored.where(F.col(DAY).isin(days)), files, "file_path", "left_anti")
            replace_days(kept, path, DAY, days)
            touched |= set(days)
    return sorted(touched)


def resent_files_withdraw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily statistics before and after the files that were sent again are
    taken out of a loaded feed; a day without typed rows left has zeros."""
    root = run_dir(spark, "resent_files_withdraw")
    lines = landing(spark, data_dir, for_parsing=True)
    tables = load_feed(spark, lines, root)
    typed, gold = {spec.table: tables[spec.table] for spec in SHAPES}, f"{root}/gold_daily_shape_stats"
    refresh_daily_table(spark, typed, gold)
    before = spark.read.parquet(gold).select(*GOLD_COLUMNS).checkpoint()
    files = resent_files(lines).checkpoint()
    days = withdraw_files(spark, tables, files)
    if days:
        touched = spark.createDataFrame([(day,) for day in days], "day date")
        refresh_daily_table(spark, typed, gold, days=touched)
    after = spark.read.parquet(gold).select(
        "loadedDate", F.col("numberOfShapes").alias("shapes_after"), F.col("totalArea").alias("area_after"))
    return before.join(after, "loadedDate", "left").select(
        "loadedDate", F.col("numberOfShapes").alias("shapes_before"), F.col("totalArea").alias("area_before"),
        F.coalesce("shapes_after", F.lit(0)).cast("bigint").alias("shapes_after"),
        F.coalesce("area_after", F.lit(0)).cast("decimal(32,2)").alias("area_after"))
