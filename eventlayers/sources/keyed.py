"""Tables stored by key, so that finding their keys again moves none of their rows.

Rows lie in buckets by the hash of their key. A join on the key reads the buckets as
they are and shuffles only the other side. Unlike the parts of
:mod:`eventlayers.sources.parts`, an appended load appears file by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlayers.operators.silver import new_rows

BUCKETS = 16


def add_keyed(rows: DataFrame, name: str, keys: list[str], folder: str, buckets: int = BUCKETS) -> None:
    """Append ``rows`` to the named table at ``folder``, which is created where absent.

    Rows of a key are gathered first, and a key too hot for one task is split.
    """
    (rows.hint("rebalance", *keys).select(*rows.columns).write.bucketBy(buckets, *keys)
     .mode("append").format("parquet").option("path", folder).saveAsTable(name))


def known_keys(candidates: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """The keys of ``candidates`` that the keyed table ``stored`` has. Only the
    distinct keys of the candidates move."""
    wanted = candidates.select(*keys).dropna().distinct()
    return stored.select(*keys).join(wanted, keys, "left_semi").distinct()


def unstored(candidates: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Candidates whose key the keyed table does not have, repeats included."""
    return new_rows(candidates, known_keys(candidates, stored, keys), keys)
