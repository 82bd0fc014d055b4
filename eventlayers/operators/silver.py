"""Silver layer: split the envelope table by kind into typed tables.

For one kind, :func:`refine` filters the envelope rows of that family and exact
kind, reads the dimensions from the payload as text (one JSON pass), validates
them, derives the measure and the surrogate key, and names the first reason a
row fails. :func:`load_kind` then appends the valid rows whose key is not yet
stored (insert-only, a left anti join on the key) and sets the others aside.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlayers.functions.keys import hash_key
from eventlayers.functions.payload import (AREA_OVERFLOW, MISSING_DIMENSION, MISSING_FIELD, NOT_INTEGER,
                                           int32, member, parse, read_fields, typed_member)
from eventlayers.functions.time import utc_text
from eventlayers.operators.joins import BROADCAST_ROWS, spread_keys
from eventlayers.operators.rows import rows_where
from eventlayers.sources.parts import add_part, location, read_parts
from eventlayers.spec import SubtypeSpec, lookup

TYPED_QUARANTINE_COLUMNS = ["event_id", "event_sub_type", "value", "loaded_at", "reason"]


def select_subtype(envelope: DataFrame, family: str, name: str) -> DataFrame:
    """Envelope rows of one family and kind; exact, case-sensitive equality.

    Both predicates reach the Parquet scan, and a table partitioned by family
    and kind is pruned to one folder.
    """
    return envelope.where((F.col("event_type") == family) & (F.col("event_sub_type") == name))


def refine(envelope: DataFrame, spec: SubtypeSpec, clock: Column | None = None, sep: str | None = None,
           keep: tuple[str, ...] = (), number: Callable[[Column], Column] = int32) -> DataFrame:
    """Typed candidates of one kind, valid or not.

    Columns: the spec's key column, event_id, event_sub_type, value,
    bronze_loaded_at, ``<dim>_text`` and ``<dim>`` per dimension, the measure
    (exact, before storage), loaded_at (``clock``, or the envelope stamp when
    no clock is given) and reason (NULL when the row may be stored).

    The key hashes the envelope stamp as UTC text and the dimension texts as
    read, joined by ``sep`` (none by default, so 1×11 and 11×1 can collide).
    ``keep`` names further envelope columns to pass on, and ``number`` turns a
    dimension text into its whole number, or NULL.

    A kind with typed members has no key column and no texts; see
    :func:`refine_members`.
    """
    if spec.types:
        return refine_members(envelope, spec, clock, keep)
    rows = select_subtype(envelope, spec.family, spec.name).select(
        "event_id", "event_sub_type", "value",
        F.col("loaded_at").alias("bronze_loaded_at"),
        read_fields("value", (*spec.dims, *spec.extras)).alias("_dims"), *keep,
    )
    texts = {f"{d}_text": F.col("_dims").getField(d) for d in spec.dims}
    texts |= {name: F.col("_dims").getField(name) for name in spec.extras}
    rows = rows.select("*", *[c.alias(n) for n, c in texts.items()]).drop("_dims")
    rows = rows.select("*", *[number(F.col(f"{d}_text")).alias(d) for d in spec.dims])
    rows = rows.withColumn(spec.measure_name, spec.measure(*[F.col(d) for d in spec.dims]))

    text_cols = [F.col(f"{d}_text") for d in spec.dims]
    missing = F.lit(False)
    not_int = F.lit(False)
    for d in spec.dims:
        missing = missing | F.col(f"{d}_text").isNull()
        not_int = not_int | F.col(d).isNull()
    too_large = F.abs(F.col(spec.measure_name)) >= F.lit(spec.measure_limit)
    reason = (F.when(missing, F.lit(MISSING_DIMENSION))
              .when(not_int, F.lit(NOT_INTEGER))
              .when(too_large, F.lit(AREA_OVERFLOW)))
    stamp = clock if clock is not None else F.col("bronze_loaded_at")
    return rows.select(
        hash_key(utc_text(F.col("bronze_loaded_at")), *text_cols, sep=sep).alias(spec.key_column),
        "*",
        stamp.alias("loaded_at"),
        reason.alias("reason"),
    )


def refine_members(envelope: DataFrame, spec: SubtypeSpec, clock: Column | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """:func:`refine` for a kind whose members have JSON types.

    A row may be stored if no member is missing or null, each has its type, and
    each fits its column, as does the measure. The first of these that fails, in
    the order of the members, is the reason.
    """
    rows = select_subtype(envelope, spec.family, spec.name).select(
        "event_id", "event_sub_type", "value", F.col("loaded_at").alias("bronze_loaded_at"),
        parse("value").alias("_v"), *[read_fields("value", (name,)).getField(name).alias(name) for name in spec.extras],
        *keep)
    rows = rows.select("*", *[member(F.col("_v"), d).alias(f"_{d}") for d in spec.dims]).drop("_v")
    read = {d: typed_member(F.col(f"_{d}"), kind) for d, kind in zip(spec.dims, spec.types)}
    rows = rows.select("*", *[value.alias(d) for d, (value, _) in read.items()])
    sized = list(spec.dims)
    if spec.measure is not None:
        exact = spec.measure(*[F.col(d) for d in spec.dims])
        fits = F.abs(exact) < F.lit(spec.measure_limit)
        rows = rows.withColumn(spec.measure_name, F.when(fits, exact))
        sized.append(spec.measure_name)
    reason = F.coalesce(
        *[F.when(F.col(f"_{d}").isNull(), F.lit(MISSING_FIELD)) for d in spec.dims],
        *[mismatch for _, mismatch in read.values()],
        *[F.when(F.col(name).isNull(), F.lit(f"{name}_overflow")) for name in sized])
    stamp = clock if clock is not None else F.col("bronze_loaded_at")
    return rows.select("*", stamp.alias("loaded_at"), reason.alias("reason")).drop(*[f"_{d}" for d in spec.dims])


def for_reuse(refined: DataFrame) -> DataFrame:
    """Refined rows to cache for several passes: the payload text is kept only
    on invalid rows, which quarantine needs; valid rows are stored without it,
    so the cache holds typed columns rather than a copy of the envelope."""
    return refined.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def stored_form(refined: DataFrame, spec: SubtypeSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid refined rows in the typed table's column order and types, followed
    by the ``keep`` columns."""
    valid = rows_where(refined, F.col("reason").isNull())
    return valid.select(*[F.col(name).cast(kind).alias(name) for name, kind in spec.column_types.items()], *keep)


def quarantine_form(refined: DataFrame) -> DataFrame:
    """Rows that fail typed validation, with the envelope columns and reason."""
    return rows_where(refined, F.col("reason").isNotNull()).select(
        "event_id", "event_sub_type", "value",
        F.col("bronze_loaded_at").alias("loaded_at"), "reason")


def new_rows(candidates: DataFrame, stored: DataFrame, key: str | list[str],
             max_broadcast: int | None = None) -> DataFrame:
    """Candidates whose key is not stored yet; duplicates among candidates stay.

    Only the key columns of the stored table are read, and their repeats are
    combined before the join. A NULL key never matches. With ``max_broadcast``,
    the candidates' distinct keys are counted; when there are at most that many
    (an incremental load), the stored keys among them are as few and are
    broadcast, so the candidates are not shuffled. Otherwise Spark chooses the
    join from the measured sizes, and adaptive execution splits a hot key of
    the candidates.
    """
    keys = [key] if isinstance(key, str) else key
    stored_keys = stored.select(*keys).dropna()
    if max_broadcast is not None:
        wanted = candidates.select(*keys).dropna().distinct()
        if wanted.count() <= max_broadcast:
            matching = stored_keys.join(F.broadcast(wanted), keys, "left_semi").distinct()
            return candidates.join(F.broadcast(matching), on=keys, how="left_anti")
    return candidates.join(spread_keys(stored_keys, *keys), on=keys, how="left_anti")


def load_kind(spark: SparkSession, envelope: DataFrame, spec: SubtypeSpec, table_dir: str,
              quarantine_dir: str | None = None, clock: Column | None = None,
              sep: str | None = None, stored_filter: Column | None = None,
              on_invalid: str = "quarantine", loads_follow_stamps: bool = False,
              quarantine_mode: str = "append") -> int:
    """Insert-only load of one kind into the typed table at ``table_dir``.

    Appends every valid row whose key is absent from the table and returns the
    number of rows appended. They appear at once, so a load that breaks off adds
    nothing and is repeated. Invalid rows go to ``quarantine_dir`` when given
    (appended, or replacing the folder with ``quarantine_mode="overwrite"``
    for a folder that belongs to one micro-batch); with ``on_invalid="fail"``
    any invalid row stops the load before anything is written. Stored rows are
    never updated or deleted, so a rerun appends nothing.

    ``stored_filter`` narrows the stored rows whose keys are compared, for a
    table whose keys can only repeat within a known range of rows (the filter
    reaches the Parquet scan and skips whole files). ``loads_follow_stamps``
    states that no typed row was ever loaded before its envelope stamp, which
    holds whenever loads run on a real clock; then a key, which hashes that
    stamp, can only be stored on rows loaded at or after it, and an incremental
    load compares its keys only with rows loaded since its earliest stamp.
    """
    refined = for_reuse(refine(envelope, spec, clock=clock, sep=sep)).persist()
    try:
        if on_invalid == "fail":
            bad = quarantine_form(refined).first()
            if bad is not None:
                raise ValueError(f"{spec.name} row {bad['event_id']} is invalid: {bad['reason']}")
        if quarantine_dir is not None:
            quarantine_form(refined).write.mode(quarantine_mode).parquet(quarantine_dir)
        stored = read_parts(spark, table_dir, spec.ddl())
        if stored_filter is not None:
            stored = stored.where(stored_filter)
        if loads_follow_stamps:
            earliest = refined.agg(F.min(F.unix_micros("bronze_loaded_at"))).first()[0]
            if earliest is not None:
                stored = stored.where(
                    F.col("loaded_at") >= F.timestamp_micros(F.lit(earliest)))
        fresh = new_rows(stored_form(refined, spec), stored, spec.keys,
                         max_broadcast=BROADCAST_ROWS)
        # Rows sharing a key are gathered by key before writing, and adaptive
        # execution splits a key too hot for one task (a rebalance, unlike a
        # plain repartition, may split a skewed partition).
        fresh = fresh.hint("rebalance", *spec.keys).select(*spec.columns).persist()
        try:
            count = fresh.count()
            if count:
                add_part(fresh, table_dir)
            return count
        finally:
            fresh.unpersist()
    finally:
        refined.unpersist()


def load_table(spark: SparkSession, envelope: DataFrame, spec: SubtypeSpec, name: str, **kwargs) -> int:
    """:func:`load_kind` into the typed table of that name in the catalog."""
    count = load_kind(spark, envelope, spec, location(spark, name), **kwargs)
    spark.catalog.refreshTable(name)
    return count


def route(spark: SparkSession, envelope: DataFrame, specs: Iterable[SubtypeSpec], name: str,
          table_dir: str, **kwargs) -> int:
    """Load the kind registered under ``name``; an unregistered name raises ValueError."""
    return load_kind(spark, envelope, lookup(specs, name), table_dir, **kwargs)


def dedupe_shapes(refined: DataFrame, spec: SubtypeSpec) -> DataFrame:
    """One valid row per shape: equal kind, envelope stamp and dimension texts.

    The survivor is the row with the smallest event_id, so the choice does not
    depend on partitioning. Key, dimensions, measure and stamp are functions of
    the shape, so only the event id varies within a group: a plain minimum,
    which combines partially before the shuffle, so a hot shape costs one row
    per partition rather than one task holding all its copies.
    """
    valid = rows_where(refined, F.col("reason").isNull())
    group = ["bronze_loaded_at", *[f"{d}_text" for d in spec.dims]]
    same = [spec.key_column, *spec.dims, spec.measure_name, "loaded_at"]
    best = valid.groupBy(*group, *same).agg(F.min("event_id").alias("event_id"))
    return best.select("event_id", *same)


def refine_all(envelope: DataFrame, specs: Iterable[SubtypeSpec], clock: Column | None = None,
               sep: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed candidates of every registered kind in one pass, in long form.

    Where :func:`refine` filters one kind (and prunes a partitioned envelope
    table to it), this reads the payload once for all kinds, which is what a
    flow straight from landed lines wants. Rows of unregistered kinds come out
    with ``sub_type`` NULL. Columns: sub_type, shape_key, event_id,
    event_sub_type, value, bronze_loaded_at, dim_a_text, dim_b_text, dim_a,
    dim_b, area decimal(38,2), loaded_at, reason, and the ``keep`` columns.
    """
    specs = list(specs)
    names: list[str] = []
    for spec in specs:
        names += [d for d in spec.dims if d not in names]
    rows = envelope.select("event_id", "event_type", "event_sub_type", "value", *keep,
                           F.col("loaded_at").alias("bronze_loaded_at"),
                           read_fields("value", tuple(names)).alias("_dims"))

    def per_kind(pick) -> Column:
        out = None
        for spec in specs:
            cond = (F.col("event_type") == spec.family) & (F.col("event_sub_type") == spec.name)
            out = F.when(cond, pick(spec)) if out is None else out.when(cond, pick(spec))
        return out

    def text(spec: SubtypeSpec, i: int) -> Column:
        if i < len(spec.dims):
            return F.col("_dims").getField(spec.dims[i])
        return F.lit(None).cast("string")

    rows = rows.select(
        "*",
        per_kind(lambda s: F.lit(s.name)).alias("sub_type"),
        per_kind(lambda s: text(s, 0)).alias("dim_a_text"),
        per_kind(lambda s: text(s, 1)).alias("dim_b_text"),
        per_kind(lambda s: F.lit(len(s.dims))).alias("_ndims"),
    ).drop("_dims")
    rows = rows.select("*", int32(F.col("dim_a_text")).alias("dim_a"),
                       int32(F.col("dim_b_text")).alias("dim_b"))

    def measure(spec: SubtypeSpec) -> Column:
        args = [F.col("dim_a"), F.col("dim_b")][:len(spec.dims)]
        return spec.measure(*args).try_cast("decimal(38,2)")

    rows = rows.withColumn("area", per_kind(measure))
    limit = per_kind(lambda s: F.lit(s.measure_limit).cast("decimal(38,0)"))
    two = F.col("_ndims") == 2
    missing = F.col("dim_a_text").isNull() | (two & F.col("dim_b_text").isNull())
    not_int = F.col("dim_a").isNull() | (two & F.col("dim_b").isNull())
    too_large = F.col("area").isNull() | (F.abs(F.col("area")) >= limit)
    reason = (F.when(F.col("sub_type").isNull(), F.lit(None).cast("string"))
              .when(missing, F.lit(MISSING_DIMENSION))
              .when(not_int, F.lit(NOT_INTEGER))
              .when(too_large, F.lit(AREA_OVERFLOW)))
    texts = [F.col("dim_a_text"), F.when(two, F.col("dim_b_text")).otherwise(F.lit(""))]
    stamp = clock if clock is not None else F.col("bronze_loaded_at")
    return rows.select(
        "sub_type",
        hash_key(utc_text(F.col("bronze_loaded_at")), *texts, sep=sep).alias("shape_key"),
        "event_id", "event_sub_type", "value", "bronze_loaded_at",
        "dim_a_text", "dim_b_text", "dim_a", "dim_b", "area",
        stamp.alias("loaded_at"), reason.alias("reason"), *keep)
