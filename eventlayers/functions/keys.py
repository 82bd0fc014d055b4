"""Hash keys over text parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(*parts: Column, sep: str | None = None) -> Column:
    """Lower-case hex MD5 of the parts joined by ``sep`` (no separator by default).

    Like SQL ``concat``, any NULL part makes the key NULL, and a NULL key never
    matches in an equi-join.
    """
    if sep is None:
        joined = F.concat(*parts)
    else:
        joined = F.concat(*[p if i == 0 else F.concat(F.lit(sep), p) for i, p in enumerate(parts)])
    return F.md5(joined)
