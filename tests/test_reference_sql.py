"""Every report that has reference SQL, against DuckDB on the same tables.

The odd dataset carries NULLs, verbatim repeats, repeated keys and padded ids.
"""

import importlib

import pytest

from tests.support import assert_same_rows, dataset, duckdb_frame

MODULES = ("travel", "emissions", "electrification", "energy", "households", "quality")


def _pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(f"tripwise.plans.{name}")
        for attr in dir(mod):
            if attr.endswith("_job"):
                base = attr[: -len("_job")]
                sql = getattr(mod, f"{base.upper()}_SQL", None)
                if isinstance(sql, str):
                    out.append(pytest.param(getattr(mod, attr), sql, id=base))
    return out


PAIRS = _pairs()
HEADLINE = {"daily_distance_distribution", "fuel_economy_by_trip_length", "household_emissions_share",
            "plugin_hybrid_savings", "electric_vehicle_savings", "alternative_grid_savings"}


def test_every_report_with_sql_is_checked():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_reference_on_odd_rows(spark, job, sql):
    folder = dataset("odd")
    assert_same_rows(job(spark, folder).toPandas(), duckdb_frame(sql, folder), rel=1e-7, abs_tol=1e-7)


@pytest.mark.parametrize("job,sql", [p for p in PAIRS if p.id in HEADLINE])
def test_headline_reports_on_small_sample(spark, job, sql):
    folder = dataset("sf0.001")
    assert_same_rows(job(spark, folder).toPandas(), duckdb_frame(sql, folder), rel=1e-7, abs_tol=1e-7)
