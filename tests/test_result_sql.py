"""Each job that states its result in SQL matches DuckDB over the same tables."""

import decimal
import math

import duckdb
import pytest

from eventlayers.plans import envelope_reports, lineage, loads, typed_reports, upkeep

MODULES = (typed_reports, envelope_reports, lineage, loads, upkeep)
CASES = [(m, name) for m in MODULES for name in m.RESULT_SQL]
TABLES = ["landing_lines", "bronze_event", "silver_rectangle", "silver_triangle", "silver_circle"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(medium):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{medium}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_sql(spark, medium, duck, module, name):
    got = getattr(module, name)(spark, medium)
    expected = duck.execute(module.RESULT_SQL[name]).fetchall()
    assert [d[0] for d in duck.description] == got.columns
    assert _bag(got.collect()) == _bag(expected)
