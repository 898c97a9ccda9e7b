"""Invariants and brute-force checks of reports that have no reference SQL."""

import math
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.fixtures import TRIPS, golden, trips_df, vehicles_df
from tests.support import dataset
from tripwise.plans import emissions, imputation, quality, sampling, travel
from tripwise.sources.schemas import text_widths
from tripwise.sources.tables import read_energy, read_table


@pytest.fixture(scope="module")
def odd(spark):
    folder = dataset("odd")
    tables = {n: read_table(spark, folder, n) for n in ("households", "persons", "vehicles", "trips")}
    tables.update({n: df for n, df in read_energy(spark, folder).items()})
    return tables


def test_distribution_is_monotone_and_bounded(odd):
    rows = travel.daily_distance_distribution(odd["trips"]).orderBy("threshold_miles").collect()
    below = [r["persons_below"] for r in rows]
    assert below == sorted(below)
    assert all(0 <= r["share"] <= 1 for r in rows)


def test_results_do_not_depend_on_partitioning(spark, odd):
    one = odd["trips"].coalesce(1)
    many = odd["trips"].repartition(13)
    a = emissions.electric_vehicle_savings(odd["households"], one, odd["vehicles"],
                                           odd["energy_co2_electricity"], odd["energy_generation"]).collect()
    b = emissions.electric_vehicle_savings(odd["households"], many, odd["vehicles"],
                                           odd["energy_co2_electricity"], odd["energy_generation"]).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_clean_savings_at_range_zero_spend_the_baseline(odd):
    rows = emissions.electric_vehicle_savings(
        odd["households"], odd["trips"], odd["vehicles"], odd["energy_co2_electricity"],
        odd["energy_generation"], ranges=(0, 84), drop_missing_codes=True).collect()
    zero = [r for r in rows if r["range_miles"] == 0]
    assert zero
    for r in zero:
        assert r["fuel_mmt"] == r["baseline_mmt"]
        assert r["electric_mmt"] == 0 or r["electric_mmt"] is None
        assert r["delta_mmt"] in (0, None)
    assert all(r["electric_mmt"] is None or r["electric_mmt"] >= 0 for r in rows)
    assert all(r["fuel_mmt"] >= 0 for r in rows)


def test_electric_leg_never_falls_as_range_rises(odd):
    df = emissions.monthly_electric_kwh(odd["trips"], odd["vehicles"]).toPandas()
    for _, g in df.groupby("yyyymm"):
        days = g.sort_values("range_miles")["vehicle_days"].tolist()
        assert days == sorted(days)


def test_sweep_rows_equal_the_published_reports(odd):
    args = (odd["households"], odd["trips"], odd["vehicles"], odd["energy_co2_electricity"],
            odd["energy_generation"])
    sweep = emissions.electrification_range_sweep(*args).toPandas()
    hybrid = emissions.plugin_hybrid_savings(*args).toPandas()
    electric = emissions.electric_vehicle_savings(*args).toPandas()
    for kind, report in (("hybrid", hybrid), ("electric", electric)):
        part = sweep[sweep["kind"] == kind].merge(report, on=["range_miles", "yyyymm"], suffixes=("", "_r"))
        assert len(part) == len(report)
        for c in ("baseline_mmt", "electric_mmt", "fuel_mmt", "delta_mmt"):
            assert ((part[c] - part[c + "_r"]).abs() <= 1e-9 * part[c].abs().clip(lower=1)).all()
        totals = part.groupby("range_miles")["delta_mmt"].sum()
        for r, total in totals.items():
            assert part[part["range_miles"] == r]["total_delta_mmt"].iloc[0] == pytest.approx(total)


def test_range_for_target_matches_a_direct_search(spark):
    g = golden(spark)
    args = (g["households"], g["trips"], g["vehicles"], g["electricity"], g["generation"])
    found = {(r["kind"], r["target_pct"]): r for r in
             emissions.range_for_target_savings(*args, max_range=320).collect()}
    for kind, fn in (("hybrid", emissions.plugin_hybrid_savings), ("electric", emissions.electric_vehicle_savings)):
        table = fn(*args, ranges=list(range(0, 321))).toPandas().dropna(subset=["delta_mmt"])
        totals = table.groupby("range_miles").apply(
            lambda x: 100 * x["delta_mmt"].sum() / x["baseline_mmt"].sum(), include_groups=False)
        for target in (10, 25, 50, 75):
            hit = [r for r, v in totals.sort_index().items() if v >= target]
            got = found[(kind, target)]
            if hit:
                assert got["range_miles"] == hit[0]
                assert got["total_pct"] == pytest.approx(totals[hit[0]])
            else:
                assert got["range_miles"] is None and got["total_pct"] is None


def _person_miles(rows):
    frame = pd.DataFrame(rows, columns=["houseid", "personid", "tdtrpnum", "vehid", "tdaydate", "trpmiles"])
    frame = frame.drop_duplicates()
    pos = frame[frame["trpmiles"].map(lambda v: v is not None and v > 0)]
    return sorted(pos.groupby(["houseid", "personid"])["trpmiles"].sum().tolist())


def test_exact_quantiles_match_nearest_rank(spark):
    rows = [(f"{h:08d}", f"{p:02d}", str(t), "01", "200803", Decimal(v))
            for h, p, t, v in [(1, 1, 1, "0.5"), (1, 1, 2, "0.5"), (1, 2, 1, "3.25"), (2, 1, 1, "7"),
                               (2, 2, 1, "7"), (3, 1, 1, "12.125"), (3, 2, 1, "-9"), (4, 1, 1, "0"),
                               (4, 2, 1, "250.5"), (5, 1, 1, "1.00001"), (5, 1, 2, "1.00001")]]
    rows.append(("00000006", "01", "1", "01", "200803", None))
    got = {r["percentile"]: r for r in travel.daily_distance_quantiles(trips_df(spark, rows)).collect()}
    values = _person_miles(rows)
    n = len(values)
    for p in range(10, 100, 10):
        k = math.ceil(p * n / 100)
        assert float(got[p]["miles"]) == pytest.approx(float(values[k - 1]))
        assert got[p]["persons"] == n


def test_approximate_quantiles_are_close_in_rank(odd):
    exact = {r["percentile"]: float(r["miles"]) for r in travel.daily_distance_quantiles(odd["trips"]).collect()}
    approx = travel.approx_daily_distance_quantiles(odd["trips"]).orderBy("percentile").collect()
    values = sorted(float(r["miles"]) for r in travel.person_daily_miles(odd["trips"]).collect()
                    if r["miles"] is not None)
    n = len(values)
    last = -math.inf
    for r in approx:
        assert r["persons"] == n
        assert r["miles"] >= last
        last = r["miles"]
        lo = sum(v < r["miles"] for v in values) + 1
        hi = sum(v <= r["miles"] for v in values)
        target = math.ceil(r["percentile"] * n / 100)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
        assert exact[r["percentile"]] > 0


def test_approximate_travellers_within_five_percent(odd):
    exact = {r["yyyymm"]: r for r in travel.trip_rate_by_month(odd["trips"]).collect()}
    raw_trips = odd["trips"].groupBy(F.col("tdaydate").cast("int").alias("m")).count().collect()
    raw = {r["m"]: r["count"] for r in raw_trips}
    for r in travel.approx_travellers_per_month(odd["trips"]).collect():
        assert abs(r["persons"] - exact[r["yyyymm"]]["persons"]) <= 0.05 * exact[r["yyyymm"]]["persons"]
        assert r["trips"] == raw[r["yyyymm"]]


def test_cluster_sample_keeps_whole_households(odd):
    sample = sampling.household_cluster_sample(odd["households"], odd["trips"], fraction=0.2, seed=3).toPandas()
    trips = odd["trips"].toPandas()
    trips["houseid"] = trips["houseid"].str.rstrip(" ")
    homes = set(odd["households"].toPandas()["houseid"].str.rstrip(" "))
    chosen = set(sample["houseid"])
    assert chosen <= homes
    expected = trips[trips["houseid"].isin(chosen)]
    assert len(sample) == len(expected)
    assert (sample["sample_weight"] == 5.0).all()
    again = sampling.household_cluster_sample(odd["households"], odd["trips"], fraction=0.2, seed=3).toPandas()
    assert set(again["houseid"]) == chosen
    picked = sampling.household_cluster_sample(odd["households"], odd["trips"], fraction=0.2, seed=3)
    n = len(homes)
    k = odd["households"].select(F.rtrim("houseid").alias("h")).distinct().where(
        sampling.uniform_draw(3, F.col("h")) < 0.2).count()
    assert abs(k - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8)
    assert picked.select("houseid").distinct().count() <= k


def test_bootstrap_point_matches_the_report(odd):
    boot = {r["yyyymm"]: r for r in sampling.household_share_bootstrap(
        odd["households"], odd["trips"], odd["vehicles"], odd["energy_co2_transport"], replicates=50).collect()}
    share = {r["yyyymm"]: r for r in emissions.household_emissions_share(
        odd["households"], odd["trips"], odd["vehicles"], odd["energy_co2_transport"]).collect()}
    assert set(boot) == set(share)
    for m, r in share.items():
        assert boot[m]["share_pct"] == pytest.approx(r["share_pct"], rel=1e-9)
        assert boot[m]["lower_pct"] <= boot[m]["upper_pct"]
        assert boot[m]["replicates"] == 50


def test_imputation_beats_type_means_and_stays_in_range(spark):
    vehicles = read_table(spark, dataset("sf0.01"), "vehicles")
    quality_row = imputation.evaluate_mpg_imputation(vehicles).first()
    assert quality_row["held_out"] > 0
    assert quality_row["model_mae"] <= quality_row["type_mean_mae"]
    labels = vehicles.where(F.col("epatmpg") > 0).agg(F.min("epatmpg"), F.max("epatmpg")).first()
    predicted = imputation.impute_vehicle_mpg(vehicles).toPandas()
    assert len(predicted) > 0
    assert predicted["predicted_mpg"].between(float(labels[0]), float(labels[1])).all()
    assert not predicted.duplicated(["houseid", "vehid"]).any()


def test_top_vehicle_days_by_brute_force(spark):
    rows = list(TRIPS) + [("00000004", "02", "2", "02", "200804", 0)]
    t, v = trips_df(spark, rows), vehicles_df(spark)
    got = [(r["rank"], r["houseid"], r["vehid"], r["yyyymm"]) for r in travel.top_vehicle_days(t, v, k=3).collect()]
    days = emissions.vehicle_day_mpg_report(t, v).toPandas().dropna(subset=["mpd"])
    days = days.sort_values(["mpd", "houseid", "vehid", "yyyymm"], ascending=[False, True, True, True]).head(3)
    assert got == [(i + 1, h, ve, m) for i, (h, ve, m) in enumerate(zip(days["houseid"], days["vehid"], days["yyyymm"]))]


def test_schema_violations_by_brute_force(odd):
    got = quality.survey_schema_violations({"trips": odd["trips"], "vehicles": odd["vehicles"]}).toPandas()
    expected = []
    for table in ("trips", "vehicles"):
        frame = odd[table].toPandas()
        for col, width in text_widths(table).items():
            if col not in frame.columns:
                continue
            values = frame[col].dropna()
            bad = values[values.map(lambda s: len(s.rstrip(" ")) > width)]
            for value, n in bad.value_counts().items():
                expected.append((table, col, value, n))
    assert sorted(map(tuple, got.itertuples(index=False, name=None))) == sorted(expected)


def test_states_add_up_to_the_national_savings(odd):
    args = (odd["households"], odd["trips"], odd["vehicles"], odd["energy_co2_electricity"],
            odd["energy_generation"])
    by_state = emissions.electric_vehicle_savings_by_state(*args).toPandas()
    national = emissions.electric_vehicle_savings(*args).toPandas()
    summed = by_state.groupby(["range_miles", "yyyymm"], dropna=False)[
        ["baseline_mmt", "electric_mmt", "fuel_mmt", "delta_mmt"]].sum(min_count=1).reset_index()
    merged = national.merge(summed, on=["range_miles", "yyyymm"], suffixes=("", "_states"), how="outer")
    assert len(merged) == len(national)
    for c in ("baseline_mmt", "electric_mmt", "fuel_mmt", "delta_mmt"):
        a, b = merged[c], merged[c + "_states"]
        assert (a.isna() == b.isna()).all(), c
        both = a.notna()
        assert ((a[both] - b[both]).abs() <= 1e-9 * a[both].abs().clip(lower=1)).all(), c
