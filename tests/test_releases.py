"""The history of energy releases: against plain Python on a sample, and small releases made up for the tests."""

import csv
import re
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import dataset
from tripwise.functions.values import DECIMAL_TEXT_PATTERN
from tripwise.plans.releases import ReleaseHistory, add_releases
from tripwise.sources.tables import ENERGY_TABLES, read_table


def number(text):
    if not re.match(DECIMAL_TEXT_PATTERN, text.strip()):
        return None
    value = Decimal(text.strip()).quantize(Decimal("0.001"), ROUND_HALF_UP)
    return value if abs(value) < 10 ** 9 else None


def expected_runs(lines):
    """The history by following each period through all releases of its table."""
    files, releases, values = {}, {}, {}
    for r in sorted(lines, key=lambda r: r.line_id):
        files.setdefault((r.delivery, r.table_name, r.file_name), []).append((r.line_id, r.line))
    rows = sorted((line_id, table, delivery, line) for (delivery, table, _), found in files.items() for line_id, line in found[1:])
    for delivery, table, _ in files:
        releases.setdefault(table, set()).add(delivery)
    for _, table, delivery, line in rows:
        msn, month, value = next(csv.reader([line]))[:3]
        if re.fullmatch(r"\s*[0-9]+\s*", month):
            values.setdefault((table, msn.rstrip(" "), int(month)), {})[delivery] = number(value)
    out = set()
    for key, held in values.items():
        order, before = sorted(releases[key[0]]), None
        runs = [[d for d, _ in run] for published, run in groupby(
            ((d, (d in held, held.get(d))) for d in order), key=lambda x: x[1]) if published[0]]
        for revision, run in enumerate(runs, 1):
            value = held[run[0]]
            change = value - before if revision > 1 and None not in (value, before) else None
            out.add((*key, revision, value, run[0], None if run[-1] == order[-1] else run[-1], change))
            before = value
    return out


def test_history_of_a_sample(spark, scratch):
    lines = read_table(spark, dataset("odd"), "raw_files").where(F.col("table_name").isin(*ENERGY_TABLES))
    history = add_releases(lines, scratch)
    found = [tuple(r) for r in history.runs().collect()]
    assert len(found) == len(set(found)) and set(found) == expected_runs(lines.collect())


# Made-up releases: values that stay, change, vanish, come back, repeat within a file or are not numbers.
RELEASES = {
    1: {"energy_generation": ["A,200801,1", "A,200802,NA", "B,200801,5", "C,200801,7", "D,month,1"], "energy_co2_transport": ["T,200801,9"]},
    2: {"energy_generation": ["A,200801,1.0", "A,200802,-", "C,200801,8", "C,200801,7"]},
    4: {"energy_generation": ["A,200801,2", "A,200802,3", "B,200801,5", "C,200801,7"], "energy_co2_transport": []},
    5: {"energy_generation": ["A,200801,1", "A,200802,3", "B,200801,6"], "energy_co2_transport": ["T,200801,9"]},
}


def made_up(spark, *numbers):
    rows = [(d, table, f"{table}.csv", line) for d in numbers for table, lines in RELEASES[d].items()
            for line in ["a,b,c,d,e,f", *(f"{x},1,Text,Unit" for x in lines)]]
    return spark.createDataFrame([(i + 1000 * r[0], *r) for i, r in enumerate(rows)],
                                 "line_id long, delivery long, table_name string, file_name string, line string")


def test_releases_one_by_one(spark, scratch):
    lines = made_up(spark, *RELEASES)
    whole = {tuple(r) for r in add_releases(lines, f"{scratch}/whole").runs().collect()}
    assert whole == expected_runs(lines.collect())
    for d in RELEASES:
        history = add_releases(made_up(spark, d), f"{scratch}/steps")
    add_releases(made_up(spark, 4), f"{scratch}/steps")
    assert {tuple(r) for r in ReleaseHistory(spark, f"{scratch}/steps").runs().collect()} == whole
    published = {(r.source, r.msn, r.yyyymm): r.value for r in history.as_of(2).collect()}
    assert published == {("energy_generation", "A", 200801): 1, ("energy_generation", "A", 200802): None,
                         ("energy_generation", "C", 200801): 7}
    assert history.as_of(3).isEmpty()
    with pytest.raises(ValueError, match="does not follow"):
        add_releases(made_up(spark, 2).withColumn("delivery", F.lit(3).cast("long")), f"{scratch}/steps")


def test_no_release(spark, scratch):
    assert add_releases(made_up(spark, 1).limit(0), scratch).runs().isEmpty()
