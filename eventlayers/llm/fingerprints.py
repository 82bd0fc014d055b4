"""Fingerprints that follow edit distance (Order MinHash).

Words are taken in runs of ``RUN``, each numbered by how often it came before.
Each of ``SLOTS`` slots ranks all runs in a random order of its own, puts the
``KEPT`` first ones back in text order and hashes them as a tuple. Two texts
agree in a slot if they share its first runs in the same order, so moved
passages lower the likeness, as they raise the edit distance.

A hash of run and number deals each run to one slot, which ranks it before those
of other slots. Long texts fill their slots with these alone; only a slot with
fewer than ``KEPT`` hashes the other runs again, with its number as the seed.

Everything is built from SQL functions. Hashes and places share one 64-bit
number, which sorts fast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 2
KEPT = 2
SLOTS = 64
# Bits for a run's place in its text, below those of its hash. Texts of more words
# give neighbouring runs one place, where their hashes order them.
PLACE_BITS = 22

_PLACE = (1 << PLACE_BITS) - 1
_SLOT_SHIFT = 65 - SLOTS.bit_length()
_TUPLE = (1 << _SLOT_SHIFT) - 1


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with a fingerprint in column ``name``: an array with a number for
    each slot, the slot in its upper bits. Equal texts give equal fingerprints; a
    null text counts as empty and gives an empty one. Texts are parted at white
    space, and the last run of a text is shorter."""
    def packed(hashed: str, place: str) -> str:
        return f"(({hashed}) & {~_PLACE}L) | (({place}) & {_PLACE}L)"

    def upper(run: str) -> str:
        return f"shiftright({run}, {PLACE_BITS})"

    def slot(run: str) -> str:
        return f"shiftright({run}, {_SLOT_SHIFT})"

    more = ", ".join(f"get(_words, i + {n})" for n in range(1, RUN))
    steps = {
        "_words": f"array_remove(split(coalesce({text}, ''), '\\\\s+'), '')",
        "_coarser": f"greatest(0, length(bin(greatest(size(_words), 1) - 1)) - {PLACE_BITS})",
        "_runs": f"sort_array(transform(_words, (w, i) -> {packed(f'xxhash64(w, {more})', 'shiftright(i, _coarser)')}))",
        "_firsts": f"filter(_runs, (r, i) -> i = 0 OR {upper('r')} <> {upper('_runs[i - 1]')})",
        "_again": f"filter(_runs, (r, i) -> i > 0 AND {upper('r')} = {upper('_runs[i - 1]')})",
        # Where groups of equal runs start, and the end.
        "_same": "filter(sequence(0, size(_again)), i -> i = 0 OR i = size(_again) OR "
                 f"{upper('_again[i]')} <> {upper('_again[i - 1]')})",
        # A run's first occurrence keeps its hash; further ones are hashed with their number.
        "_numbered": "sort_array(concat(_firsts, flatten(transform(slice(_same, 1, size(_same) - 1), (s, g) -> "
                     "transform(slice(_again, s + 1, _same[g + 1] - s), (r, n) -> "
                     + packed(f"xxhash64({upper('r')}, n)", "r") + ")))))",
        # The smallest of each slot: those whose slot does not reach back KEPT places.
        "_least": f"filter(_numbered, (r, i) -> i < {KEPT} OR {slot('r')} <> {slot(f'_numbered[i - {KEPT}]')})",
        "_full": f"filter(transform(_least, (r, i) -> CASE WHEN i >= {KEPT - 1} AND {slot('r')} = "
                 f"{slot(f'_least[i - {KEPT - 1}]')} THEN slice(_least, i - {KEPT - 2}, {KEPT}) END), g -> g IS NOT NULL)",
        "_short": f"IF(size(_numbered) = 0, array(), array_except(sequence({-SLOTS // 2}L, {SLOTS // 2 - 1}L), "
                  f"transform(_full, g -> {slot('g[0]')})))",
        # Ranks of all runs in a short slot, its own first, each with the run's index in the lower bits.
        "_filled": "transform(_short, s -> struct(s AS slot, transform(slice(sort_array(transform(_numbered, (r, i) -> "
                   f"IF({slot('r')} = s, i - {_PLACE + 1}L, "
                   f"(xxhash64({upper('r')}, s) & {(1 << 63) - 1 - _PLACE}L) | i))), 1, {KEPT}), "
                   f"p -> _numbered[CAST(p & {_PLACE}L AS INT)]) AS runs))",
        name: f"sort_array(transform(concat(transform(_full, g -> struct({slot('g[0]')} AS slot, g AS runs)), _filled), "
              f"t -> shiftleft(t.slot, {_SLOT_SHIFT}) | (xxhash64(transform(array_sort(transform(t.runs, "
              f"r -> struct(r & {_PLACE}L AS place, {upper('r')} AS run))), r -> r.run)) & {_TUPLE}L)))",
    }
    for column, expression in steps.items():
        rows = rows.withColumn(column, F.expr(expression))
    return rows.drop(*list(steps)[:-1])


def likeness(first: Column | str, second: Column | str) -> Column:
    """The share of slots filled in either fingerprint in which both agree; 1
    for two empty ones."""
    def slots(print: Column | str) -> Column:
        return F.transform(print, lambda slot: F.shiftright(slot, _SLOT_SHIFT))

    filled = F.size(F.array_union(slots(first), slots(second)))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(first, second)) / filled)


def fingerprint_text(fingerprint: Column | str) -> Column:
    """A fingerprint as text: 16 hex digits for each filled slot."""
    return F.array_join(F.transform(fingerprint, lambda slot: F.lpad(F.lower(F.hex(slot)), 16, "0")), ".")
