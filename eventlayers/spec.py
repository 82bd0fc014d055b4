"""Declarative description of one kind of event.

A kind (a *subtype*) is data, not a subclass: which family and ``type`` it
takes from the envelope table, which payload members it reads and as what, what
identifies a row, how its measure follows from the members and how the measure
is stored. One spec drives routing, validation, the key, the table layout and
the daily statistics.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column


@dataclass(frozen=True)
class SubtypeSpec:
    """One typed kind of event.

    ``dims`` are payload members. Without ``types`` they are whole numbers, sent
    as numbers or as text. With ``types`` (int, bigint, decimal or date, one for
    each) they must be JSON values of that type; decimals are rounded half away
    from zero. ``key`` names the members that identify a row; without it a row is
    known by a hash of its stamp and dimensions, stored as ``key_column``.

    ``measure`` receives the dimensions as typed columns, in ``dims`` order, and
    returns the exact measure; it is stored as ``measure_type`` and must stay
    below ``measure_limit`` in magnitude, or the row is rejected as too large to
    store.

    ``extras`` names further payload members to store as text, after the other
    columns. They are NULL where missing and never make a row invalid.
    """

    family: str
    name: str
    dims: tuple[str, ...]
    measure: Callable[..., Column] | None = None
    measure_type: str = ""
    measure_limit: int = 0
    measure_name: str = "area"
    table: str = ""
    key_column: str = ""
    types: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    extras: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.table:
            object.__setattr__(self, "table", f"silver_{self.name}")
        if self.types and len(self.types) != len(self.dims):
            raise ValueError(f"{self.name} needs one type for each of {self.dims}")
        if bool(self.types) != bool(self.key) or not set(self.key) <= set(self.dims):
            raise ValueError(f"{self.name} needs types and a key among {self.dims}, or neither")
        if not self.key_column and not self.key:
            object.__setattr__(self, "key_column", f"{self.name}_event_id")
        if self.extras and (taken := set(self.extras) & {*replace(self, extras=()).columns, "value", "event_sub_type"}):
            raise ValueError(f"{self.name} has columns {sorted(taken)} already")

    def with_measure(self, measure: Callable[..., Column], measure_type: str,
                     measure_limit: int) -> "SubtypeSpec":
        """The same kind with another measure rule, for example more decimals."""
        return replace(self, measure=measure, measure_type=measure_type, measure_limit=measure_limit)

    def with_extras(self, *names: str) -> "SubtypeSpec":
        """The same kind with further payload members stored as text."""
        return replace(self, extras=(*self.extras, *names))

    @property
    def keys(self) -> list[str]:
        """Columns that identify a row of the typed table."""
        return list(self.key) or [self.key_column]

    @property
    def column_types(self) -> dict[str, str]:
        """Type of each column of the typed table, in stored order."""
        types = {} if self.key else {self.key_column: "string"}
        types |= {"event_id": "string"} | dict(zip(self.dims, self.types or ["int"] * len(self.dims)))
        if self.measure is not None:
            types[self.measure_name] = self.measure_type
        return types | {"loaded_at": "timestamp"} | dict.fromkeys(self.extras, "string")

    @property
    def columns(self) -> list[str]:
        """Stored column order of the typed table."""
        return list(self.column_types)

    def ddl(self) -> str:
        """Column list for ``CREATE TABLE``."""
        return ", ".join(f"`{name}` {kind.upper()}" for name, kind in self.column_types.items())


def registry(specs: Iterable[SubtypeSpec]) -> dict[str, SubtypeSpec]:
    """Index specs by kind name; a kind may be registered once."""
    out: dict[str, SubtypeSpec] = {}
    for spec in specs:
        if spec.name in out:
            raise ValueError(f"kind {spec.name!r} is registered twice")
        out[spec.name] = spec
    return out


def lookup(specs: Iterable[SubtypeSpec], name: str) -> SubtypeSpec:
    """The spec registered for ``name``; an unregistered kind raises ValueError."""
    found = registry(specs).get(name)
    if found is None:
        raise ValueError(f"no typed table is registered for kind {name!r}")
    return found
