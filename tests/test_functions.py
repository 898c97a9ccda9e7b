"""Column functions on small literal inputs."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tripwise.functions import (change_from_baseline, integer_code, is_decimal_text, month_key,
                                parse_energy_value, period_matches, positive_vehicle_id, ratio)
from tripwise.functions.values import energy_value_overflows


def _one(spark, rows, schema, *cols):
    return spark.createDataFrame(rows, schema).select(*cols).collect()


def test_energy_values(spark):
    texts = [" 1.234560E+04 ", "1.2345", "-0.0005", "160", "+5", ".5", "5.", "nan", "NaN", "inf", "Infinity",
             "Not Available", "Not Meaningful", "", "1e12", "12,5", None]
    rows = _one(spark, [(t,) for t in texts], "v string",
                F.col("v"), parse_energy_value("v").alias("d"), is_decimal_text("v").alias("ok"),
                energy_value_overflows("v").alias("over"))
    got = {r["v"]: (r["d"], r["ok"], r["over"]) for r in rows}
    assert got[" 1.234560E+04 "] == (Decimal("12345.600"), True, False)
    assert got["1.2345"][0] == Decimal("1.235")
    assert got["-0.0005"][0] == Decimal("-0.001")
    assert got["+5"][0] == Decimal("5.000") and got[".5"][0] == Decimal("0.500") and got["5."][0] == Decimal("5.000")
    for word in ("nan", "NaN", "inf", "Infinity", "Not Available", "Not Meaningful", "", "12,5", None):
        assert got[word] == (None, False, False), word
    assert got["1e12"] == (None, True, True)


def test_ids_and_months(spark):
    rows = _one(spark, [("01 ",), ("XX",), ("-9",), ("-1",), ("1.5",), (" 2",), (None,)], "v string",
                F.col("v"), integer_code("v").alias("code"), positive_vehicle_id("v").alias("pos"))
    got = {r["v"]: (r["code"], r["pos"]) for r in rows}
    assert got["01 "] == (1, True)
    assert got["XX"] == (None, False) and got["1.5"] == (None, False) and got[None] == (None, False)
    assert got["-9"] == (-9, False) and got["-1"] == (-1, False)
    months = _one(spark, [("200803",), ("200803 ",), ("2008-03",)], "v string", month_key("v").alias("m"))
    assert [r["m"] for r in months] == [200803, 200803, None]


def test_period_patterns(spark):
    rows = _one(spark, [(200813,), (201401,), (200803,)], "p int", F.col("p"),
                period_matches("p", "%13").alias("total"), period_matches("p", "2014%").alias("y2014"))
    got = {r["p"]: (r["total"], r["y2014"]) for r in rows}
    assert got == {200813: (True, False), 201401: (False, True), 200803: (False, False)}


def test_ratio_and_change(spark):
    delta, pct = change_from_baseline("b", "e", "f")
    rows = _one(spark, [(10.0, 2.0, 3.0), (0.0, 0.0, 0.0), (10.0, None, 3.0)], "b double, e double, f double",
                ratio("e", "b").alias("r"), delta.alias("d"), pct.alias("p"))
    assert rows[0]["r"] == pytest.approx(0.2) and rows[0]["d"] == 5.0 and rows[0]["p"] == pytest.approx(50.0)
    assert rows[1]["r"] is None and rows[1]["d"] == 0.0 and rows[1]["p"] is None
    assert rows[2]["d"] is None and rows[2]["p"] is None
