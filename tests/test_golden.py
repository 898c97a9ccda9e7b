"""The six reports on the worked example, against values worked out by hand in exact arithmetic."""

import pytest

from tests.fixtures import golden
from tripwise.plans import emissions, travel


@pytest.fixture(scope="module")
def g(spark):
    return golden(spark)


def _by(rows, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows}


def test_daily_distance_distribution(g):
    rows = _by(travel.daily_distance_distribution(g["trips"]).collect(), "threshold_miles")
    assert sorted(rows) == list(range(5, 105, 5))
    expected = {5: 0, 10: 0, 15: 1, 20: 1}
    for t, r in rows.items():
        assert r["persons_total"] == 6
        assert r["persons_below"] == expected.get(t, 3)
        assert r["share"] == pytest.approx(r["persons_below"] / 6)


def test_fuel_economy_by_trip_length(g):
    rows = _by(travel.fuel_economy_by_trip_length_report(g["trips"], g["vehicles"]).collect(), "threshold_miles")
    for t, r in rows.items():
        assert r["avg_mpg"] == pytest.approx(20.0 if t <= 20 else 23.75)


def test_household_emissions_share(g):
    rows = _by(emissions.household_emissions_share(g["households"], g["trips"], g["vehicles"],
                                                   g["transport"]).collect(), "yyyymm")
    assert sorted(rows) == [200803, 200804]
    assert rows[200803]["household_mmt"] == pytest.approx(94.985341, abs=1e-6)
    assert rows[200803]["share_pct"] == pytest.approx(59.365838, abs=1e-6)
    assert rows[200804]["household_mmt"] == pytest.approx(898.321777, abs=1e-6)
    assert rows[200804]["share_pct"] == pytest.approx(598.881185, abs=1e-6)


def test_scale_truncates(g):
    rows = _by(emissions.household_scale(g["households"]).collect(), "yyyymm")
    assert rows[200803]["scale"] == 39179333
    assert rows[200804]["scale"] == 117538000


EXPECTED = {
    "hybrid": {(20, 200803): (7.557960, 75.556521, 11.870860, 12.497570),
               (20, 200804): (12.968359, 814.756961, 70.596457, 7.858705)},
    "charged": {(20, 200803): (11.578151, 75.556521, 7.850669, 8.265137),
                (20, 200804): (51.873437, 814.756961, 31.691379, 3.527843)},
    "electric": {(84, 200803): (7.557960, 80.953415, 6.473966, 6.815752),
                 (84, 200804): (12.968359, 877.430573, 7.922845, 0.881961)},
    "mix": {(84, 200803): (3.149150, 80.953415, 10.882775, 11.457321),
            (84, 200804): (5.187344, 877.430573, 15.703860, 1.748133)},
}


@pytest.mark.parametrize("case", sorted(EXPECTED))
def test_scenarios(g, case):
    args = (g["households"], g["trips"], g["vehicles"], g["electricity"], g["generation"])
    if case == "hybrid":
        df = emissions.plugin_hybrid_savings(*args)
    elif case == "charged":
        df = emissions.plugin_hybrid_savings(*args, charge_first_miles=True)
    elif case == "electric":
        df = emissions.electric_vehicle_savings(*args)
    else:
        df = emissions.alternative_grid_savings(*args)
    rows = _by(df.collect(), "range_miles", "yyyymm")
    for key, (electric, fuel, delta, pct) in EXPECTED[case].items():
        r = rows[key]
        assert r["electric_mmt"] == pytest.approx(electric, abs=1e-6)
        assert r["fuel_mmt"] == pytest.approx(fuel, abs=1e-6)
        assert r["delta_mmt"] == pytest.approx(delta, abs=1e-6)
        assert r["delta_pct"] == pytest.approx(pct, abs=1e-6)
        assert r["baseline_mmt"] == pytest.approx(r["electric_mmt"] + r["fuel_mmt"] + r["delta_mmt"])


def test_row_counts(g):
    args = (g["households"], g["trips"], g["vehicles"], g["electricity"], g["generation"])
    assert emissions.plugin_hybrid_savings(*args).count() == 6
    assert emissions.electric_vehicle_savings(*args).count() == 8
    assert emissions.alternative_grid_savings(*args).count() == 8
