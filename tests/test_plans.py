"""Physical-plan checks: built-in expressions only, and one scan of the trip table per report."""

import re

import pytest

from tests.support import dataset
from tripwise.plans import emissions, energy, quality, travel

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

REPORTS = {
    "daily_distance_distribution": travel.daily_distance_distribution_job,
    "fuel_economy_by_trip_length": travel.fuel_economy_by_trip_length_job,
    "household_emissions_share": emissions.household_emissions_share_job,
    "plugin_hybrid_savings": emissions.plugin_hybrid_savings_job,
    "plugin_hybrid_savings_charged": emissions.plugin_hybrid_savings_charged_job,
    "electric_vehicle_savings": emissions.electric_vehicle_savings_job,
    "electric_vehicle_savings_clean": emissions.electric_vehicle_savings_clean_job,
    "alternative_grid_savings": emissions.alternative_grid_savings_job,
    "vehicle_day_mpg": emissions.vehicle_day_mpg_job,
    "daily_distance_quantiles": travel.daily_distance_quantiles_job,
}


def _plan(df) -> str:
    """The physical plan after running the query: with adaptive execution, its final part only."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def _trip_scans(plan: str) -> int:
    return len(re.findall(r"FileScan parquet [^\n]*trips\.parquet", plan))


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_one_trip_scan_and_no_python(spark, name):
    plan = _plan(REPORTS[name](spark, dataset("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert _trip_scans(plan) == 1, plan


@pytest.mark.parametrize("job", [quality.survey_key_violations_job, energy.series_catalog_job,
                                 emissions.monthly_electric_kwh_job, travel.travel_mode_share_job])
def test_other_reports_use_builtin_expressions(spark, job):
    plan = _plan(job(spark, dataset("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_month_filters_reach_the_energy_scan(spark):
    plan = _plan(emissions.transport_co2_monthly_job(spark, dataset("sf0.001")))
    assert "PushedFilters" in plan and "yyyymm" in plan.split("PushedFilters")[1][:300]
