"""Data-quality checks of the survey tables, and the clean trip table the reports rely on.

Each check reads its tables once and aggregates before any join: rows are grouped per
key (or per person or vehicle) first, so a household holding a large share of all
trips is a few rows when it meets its parent table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.keys import integer_code, month_key, trimmed
from tripwise.operators.survey import DIGEST, distinct_rows, row_digest, trimmed_ids
from tripwise.session import fresh_work_dir
from tripwise.sources.schemas import SURVEY_ID_COLUMNS, SURVEY_KEYS, text_widths
from tripwise.sources.sinks import TableGroupWriter
from tripwise.sources.tables import read_survey, read_table


def width_violation_flags(df: DataFrame, table: str) -> list[tuple[str, F.Column]]:
    """(column, violates) for each declared text column present in ``df``.

    A value violates when, trailing blanks removed, it has more characters than the
    column's declared width; NULL never violates and leading blanks count.
    """
    widths = text_widths(table)
    return [(c, F.coalesce(F.char_length(trimmed(c)) > widths[c], F.lit(False)))
            for c in df.columns if c in widths]


def survey_schema_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every survey text value longer than its declared width, per table, column and value."""
    parts = []
    for table, df in tables.items():
        flags = width_violation_flags(df, table)
        if not flags:
            continue
        cells = F.filter(F.array(*[F.when(v, F.struct(F.lit(c).alias("column_name"),
                                                      F.col(c).cast("string").alias("value")))
                                   for c, v in flags]), lambda x: x.isNotNull())
        parts.append(df.select(F.explode(cells).alias("cell"))
                     .groupBy(F.col("cell.column_name").alias("column_name"),
                              F.col("cell.value").alias("value"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), "column_name", "value", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_groups(df: DataFrame, table: str) -> DataFrame:
    """Per primary key (trimmed parts): ``rows``, ``distinct_rows`` and ``has_null``.

    Rows are told apart by a digest of all their columns, so only keys and digests are shuffled;
    verbatim repeats collapse before that.
    """
    key = list(SURVEY_KEYS[table])
    ids = [c for c in SURVEY_ID_COLUMNS[table] if c in df.columns]
    trimmed_rows = df.withColumns({c: trimmed(c) for c in ids})
    digest = row_digest(trimmed_rows.columns)
    per_row = trimmed_rows.select(*key, *digest).groupBy(*key, *DIGEST).agg(F.count(F.lit(1)).alias("_n"))
    has_null = F.lit(False)
    for c in key:
        has_null = has_null | F.col(c).isNull()
    return (per_row.groupBy(*key)
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("has_null", has_null))


def survey_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary keys of the survey tables held by more than one row or with a NULL part."""
    parts = []
    for table, df in tables.items():
        key = list(SURVEY_KEYS[table])
        groups = key_groups(df, table).where((F.col("rows") > 1) | F.col("has_null"))
        key_text = F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in key])
        parts.append(groups.select(F.lit(table).alias("table_name"), key_text.alias("key_text"),
                                   "rows", "distinct_rows", "has_null"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _keys_of(df: DataFrame, cols) -> DataFrame:
    return df.select(*[trimmed(c).alias(c) for c in cols]).distinct()


def survey_orphan_rows(households: DataFrame, persons: DataFrame, vehicles: DataFrame,
                       trips: DataFrame) -> DataFrame:
    """Child rows whose household, person or vehicle is missing from its parent table.

    Children are counted per parent key before the anti-join, so the join sees one row
    per person or vehicle rather than one per trip.
    """
    house_keys = _keys_of(households, ["houseid"])
    person_keys = _keys_of(persons, ["houseid", "personid"])
    vehicle_keys = _keys_of(vehicles, ["houseid", "vehid"])
    t = trips.select(trimmed("houseid").alias("houseid"), trimmed("personid").alias("personid"),
                     trimmed("tdtrpnum").alias("tdtrpnum"), trimmed("vehid").alias("vehid"))
    p = persons.select(trimmed("houseid").alias("houseid"), trimmed("personid").alias("personid"))
    v = vehicles.select(trimmed("houseid").alias("houseid"), trimmed("vehid").alias("vehid"))

    def orphans(name: str, rows: DataFrame, parent_cols, parent: DataFrame, child_key) -> DataFrame:
        per_parent = (rows.groupBy(*parent_cols)
                      .agg(F.count(F.lit(1)).alias("rows"),
                           F.count_distinct(*[c for c in child_key if c not in parent_cols]).alias("keys")
                           if any(c not in parent_cols for c in child_key)
                           else F.lit(1).cast("long").alias("keys")))
        missing = per_parent.join(parent, list(parent_cols), "left_anti")
        return missing.agg(F.lit(name).alias("check_name"),
                           F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
                           F.coalesce(F.sum("keys"), F.lit(0)).cast("long").alias("keys"))

    code = integer_code("vehid")
    parts = [
        orphans("persons_household", p, ["houseid"], house_keys, ["houseid", "personid"]),
        orphans("vehicles_household", v, ["houseid"], house_keys, ["houseid", "vehid"]),
        orphans("trips_person", t, ["houseid", "personid"], person_keys, ["houseid", "personid", "tdtrpnum"]),
        t.where(code > 0).join(vehicle_keys, ["houseid", "vehid"], "left_anti")
        .groupBy("houseid", "personid", "tdtrpnum").agg(F.count(F.lit(1)).alias("rows"))
        .agg(F.lit("trips_vehicle").alias("check_name"), F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
             F.count(F.lit(1)).alias("keys")),
        t.where(code.isNull()).agg(F.lit("trips_vehicle_code").alias("check_name"),
                                   F.count(F.lit(1)).alias("rows"),
                                   F.count_distinct("houseid", "personid", "tdtrpnum").alias("keys")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def trip_month_mismatches(trips: DataFrame, vehicles: DataFrame, households: DataFrame) -> DataFrame:
    """Trip rows whose month differs from their household's or their vehicle's month."""
    t = trips.select(trimmed("houseid").alias("houseid"), trimmed("personid").alias("personid"),
                     trimmed("tdtrpnum").alias("tdtrpnum"), trimmed("vehid").alias("vehid"),
                     month_key("tdaydate").alias("trip_month"))
    h = (households.select(trimmed("houseid").alias("houseid"),
                           month_key("tdaydate").alias("household_month")).distinct())
    v = (vehicles.select(trimmed("houseid").alias("houseid"), trimmed("vehid").alias("vehid"),
                         month_key("tdaydate").alias("vehicle_month")).distinct())
    joined = t.join(h, "houseid", "left").join(v, ["houseid", "vehid"], "left")
    differs = (~F.col("household_month").eqNullSafe(F.col("trip_month")) & F.col("household_month").isNotNull()) | \
              (~F.col("vehicle_month").eqNullSafe(F.col("trip_month")) & F.col("vehicle_month").isNotNull())
    return joined.where(differs).select("houseid", "personid", "tdtrpnum", "trip_month",
                                        "household_month", "vehicle_month")


def households_without_trips(households: DataFrame, trips: DataFrame) -> DataFrame:
    """Households with no trip row at all, counted by household month."""
    travelled = _keys_of(trips, ["houseid"]).withColumn("travelled", F.lit(True))
    h = households.select(trimmed("houseid").alias("houseid"),
                          month_key("tdaydate").alias("yyyymm")).distinct()
    return (h.join(travelled, "houseid", "left").groupBy("yyyymm")
            .agg(F.count_distinct("houseid").alias("households"),
                 F.count_distinct(F.when(F.col("travelled").isNull(), F.col("houseid"))).alias("without_trips"))
            .withColumn("share", F.try_divide(F.col("without_trips").cast("double"),
                                              F.col("households").cast("double"))))


def household_roster_consistency(households: DataFrame, persons: DataFrame,
                                 vehicles: DataFrame) -> DataFrame:
    """Households whose stated size or vehicle count differs from their person or vehicle rows."""
    h = distinct_rows(households, "households").select("houseid", "hhsize", "hhvehcnt")
    p = (persons.select(trimmed("houseid").alias("houseid"), trimmed("personid").alias("personid"))
         .groupBy("houseid").agg(F.count_distinct("personid").alias("person_rows")))
    v = (vehicles.select(trimmed("houseid").alias("houseid"), trimmed("vehid").alias("vehid"))
         .groupBy("houseid").agg(F.count_distinct("vehid").alias("vehicle_rows")))
    out = (h.join(p, "houseid", "left").join(v, "houseid", "left")
           .select("houseid", "hhsize",
                   F.coalesce("person_rows", F.lit(0).cast("long")).alias("person_rows"), "hhvehcnt",
                   F.coalesce("vehicle_rows", F.lit(0).cast("long")).alias("vehicle_rows")))
    # A NULL stated count disagrees with nothing: only definite differences are listed.
    differs = ((F.col("person_rows") != F.col("hhsize").cast("long"))
               | (F.col("vehicle_rows") != F.col("hhvehcnt").cast("long")))
    return out.where(F.coalesce(differs, F.lit(False)))


def split_trip_keys(trips: DataFrame, wanted: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(clean, conflicting) distinct trip rows; of the clean ones only the ``wanted`` columns, all by default.

    Ids lose trailing blanks and verbatim repeats collapse.  A trip key that still has
    more than one distinct row is conflicting: all its rows go to quarantine and none to
    the clean table.  The clean side is one grouping by key: each group carries one row and the
    least and greatest digest of its rows, which differ when the rows do.
    """
    key = list(SURVEY_KEYS["trips"])
    rows = trips.withColumns({c: trimmed(c) for c in SURVEY_ID_COLUMNS["trips"]})
    columns = list(wanted or rows.columns)
    others = F.struct(*[F.col(c) for c in columns if c not in key]).alias("_row")
    per_key = rows.select(*key, others, *row_digest(rows.columns)).groupBy(*key).agg(
        F.any_value("_row").alias("_row"),
        F.expr(" AND ".join(f"min({d}) = max({d})" for d in DIGEST)).alias("_same"))
    clean = per_key.where("_same").select(*key, "_row.*").select(*columns)
    quarantine = distinct_rows(trips, "trips").join(per_key.where("NOT _same").select(*key), key, "left_semi")
    return clean, quarantine


def clean_trip_table(trips: DataFrame) -> DataFrame:
    """One row per clean trip key: key, vehicle id, month text and miles."""
    return split_trip_keys(trips, ["houseid", "personid", "tdtrpnum", "vehid", "tdaydate", "trpmiles"])[0]


# So many hashes of repeated keys are sent to every task; with more, all rows are grouped by key.
BROADCAST_HASHES = 4_000_000


def trip_key_hash() -> F.Column:
    """64 bits of a trip's key; rows of one key agree in it, and rarely those of two."""
    return F.xxhash64(*[trimmed(c) for c in SURVEY_KEYS["trips"]])


def repeated_key_hashes(trips: DataFrame) -> DataFrame:
    """``_key``: each ``trip_key_hash`` that more than one row has."""
    return (trips.select(trip_key_hash().alias("_key")).groupBy("_key").agg(F.count(F.lit(1)).alias("_rows"))
            .where("_rows > 1").select("_key"))


def write_clean_trip_table(trips: DataFrame, target_dir: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write the clean trip table (all columns) and the quarantined conflicting rows.

    Most trip keys have one row, which is clean as it stands.  Only the rows whose key may come
    again are grouped, so the others are never shuffled.

    Returns the two table folders: ``trips_clean`` and ``trips_quarantine``.
    """
    names = ["trips_clean", "trips_quarantine"]
    group = TableGroupWriter(trips.sparkSession, target_dir, names, mode, [trips])
    pending = group.prepare()
    if pending:
        repeated = repeated_key_hashes(trips).persist()
        try:
            if repeated.count() <= BROADCAST_HASHES:
                hashed = trips.withColumn("_key", trip_key_hash())
                single = hashed.join(F.broadcast(repeated), "_key", "left_anti").drop("_key")
                clean, quarantine = split_trip_keys(
                    hashed.join(F.broadcast(repeated), "_key", "left_semi").drop("_key"))
                clean = trimmed_ids(single, "trips").unionByName(clean)
            else:
                clean, quarantine = split_trip_keys(trips)
            frames = dict(zip(names, (clean, quarantine)))
            for name in pending:
                group.write(name, frames[name])
        finally:
            repeated.unpersist()
    group.finish()
    return {name: group.table_dir(name) for name in names}


# --- reference SQL -------------------------------------------------------------------------

SURVEY_KEY_VIOLATIONS_SQL = """
WITH k AS (
  SELECT 'households' AS table_name, rtrim(houseid) AS k1, NULL AS k2, NULL AS k3, (t::VARCHAR) AS r FROM
    (SELECT * REPLACE (rtrim(houseid) AS houseid) FROM households) t
  UNION ALL SELECT 'persons', rtrim(houseid), rtrim(personid), NULL, t::VARCHAR FROM
    (SELECT * REPLACE (rtrim(houseid) AS houseid, rtrim(personid) AS personid) FROM persons) t
  UNION ALL SELECT 'vehicles', rtrim(houseid), rtrim(vehid), NULL, t::VARCHAR FROM
    (SELECT * REPLACE (rtrim(houseid) AS houseid, rtrim(vehid) AS vehid) FROM vehicles) t
  UNION ALL SELECT 'trips', rtrim(houseid), rtrim(personid), rtrim(tdtrpnum), t::VARCHAR FROM
    (SELECT * REPLACE (rtrim(houseid) AS houseid, rtrim(personid) AS personid, rtrim(tdtrpnum) AS tdtrpnum,
                       rtrim(vehid) AS vehid) FROM trips) t)
SELECT table_name,
       CASE table_name WHEN 'households' THEN COALESCE(k1, '')
                       WHEN 'trips' THEN COALESCE(k1, '') || '|' || COALESCE(k2, '') || '|' || COALESCE(k3, '')
                       ELSE COALESCE(k1, '') || '|' || COALESCE(k2, '') END AS key_text,
       COUNT(*) AS rows, COUNT(DISTINCT r) AS distinct_rows,
       bool_or(k1 IS NULL OR (table_name <> 'households' AND k2 IS NULL) OR (table_name = 'trips' AND k3 IS NULL)) AS has_null
FROM k GROUP BY table_name, k1, k2, k3
HAVING COUNT(*) > 1 OR bool_or(k1 IS NULL OR (table_name <> 'households' AND k2 IS NULL) OR (table_name = 'trips' AND k3 IS NULL))
"""

SURVEY_ORPHAN_ROWS_SQL = """
WITH h AS (SELECT DISTINCT rtrim(houseid) AS houseid FROM households),
p AS (SELECT rtrim(houseid) AS houseid, rtrim(personid) AS personid FROM persons),
v AS (SELECT rtrim(houseid) AS houseid, rtrim(vehid) AS vehid FROM vehicles),
t AS (SELECT rtrim(houseid) AS houseid, rtrim(personid) AS personid, rtrim(tdtrpnum) AS tdtrpnum,
             rtrim(vehid) AS vehid,
             CASE WHEN regexp_matches(rtrim(vehid), '^[+-]?[0-9]+$') THEN TRY_CAST(rtrim(vehid) AS BIGINT) END AS code
      FROM trips)
SELECT 'persons_household' AS check_name, COUNT(*) AS rows, COUNT(DISTINCT (houseid, personid)) AS keys
FROM p WHERE houseid NOT IN (SELECT houseid FROM h)
UNION ALL
SELECT 'vehicles_household', COUNT(*), COUNT(DISTINCT (houseid, vehid)) FROM v WHERE houseid NOT IN (SELECT houseid FROM h)
UNION ALL
SELECT 'trips_person', COUNT(*), COUNT(DISTINCT (houseid, personid, tdtrpnum)) FROM t
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.houseid = t.houseid AND p.personid = t.personid)
UNION ALL
SELECT 'trips_vehicle', COUNT(*), COUNT(DISTINCT (houseid, personid, tdtrpnum)) FROM t
WHERE code > 0 AND NOT EXISTS (SELECT 1 FROM v WHERE v.houseid = t.houseid AND v.vehid = t.vehid)
UNION ALL
SELECT 'trips_vehicle_code', COUNT(*), COUNT(DISTINCT (houseid, personid, tdtrpnum)) FROM t WHERE code IS NULL
"""

TRIP_MONTH_MISMATCHES_SQL = """
WITH t AS (SELECT rtrim(houseid) AS houseid, rtrim(personid) AS personid, rtrim(tdtrpnum) AS tdtrpnum,
                  rtrim(vehid) AS vehid, CAST(tdaydate AS INTEGER) AS trip_month FROM trips),
h AS (SELECT DISTINCT rtrim(houseid) AS houseid, CAST(tdaydate AS INTEGER) AS household_month FROM households),
v AS (SELECT DISTINCT rtrim(houseid) AS houseid, rtrim(vehid) AS vehid, CAST(tdaydate AS INTEGER) AS vehicle_month FROM vehicles)
SELECT t.houseid, t.personid, t.tdtrpnum, t.trip_month, h.household_month, v.vehicle_month
FROM t LEFT JOIN h USING (houseid) LEFT JOIN v ON v.houseid = t.houseid AND v.vehid = t.vehid
WHERE (h.household_month IS NOT NULL AND h.household_month IS DISTINCT FROM t.trip_month)
   OR (v.vehicle_month IS NOT NULL AND v.vehicle_month IS DISTINCT FROM t.trip_month)
"""

HOUSEHOLDS_WITHOUT_TRIPS_SQL = """
WITH h AS (SELECT DISTINCT rtrim(houseid) AS houseid, CAST(tdaydate AS INTEGER) AS yyyymm FROM households),
t AS (SELECT DISTINCT rtrim(houseid) AS houseid FROM trips)
SELECT yyyymm, COUNT(DISTINCT h.houseid) AS households,
       COUNT(DISTINCT CASE WHEN t.houseid IS NULL THEN h.houseid END) AS without_trips,
       COUNT(DISTINCT CASE WHEN t.houseid IS NULL THEN h.houseid END)::DOUBLE / COUNT(DISTINCT h.houseid) AS share
FROM h LEFT JOIN t USING (houseid) GROUP BY yyyymm
"""

HOUSEHOLD_ROSTER_CONSISTENCY_SQL = """
WITH h AS (SELECT DISTINCT rtrim(houseid) AS houseid, hhsize, hhvehcnt FROM households),
p AS (SELECT rtrim(houseid) AS houseid, COUNT(DISTINCT rtrim(personid)) AS person_rows FROM persons GROUP BY 1),
v AS (SELECT rtrim(houseid) AS houseid, COUNT(DISTINCT rtrim(vehid)) AS vehicle_rows FROM vehicles GROUP BY 1)
SELECT h.houseid, h.hhsize, COALESCE(p.person_rows, 0) AS person_rows, h.hhvehcnt, COALESCE(v.vehicle_rows, 0) AS vehicle_rows
FROM h LEFT JOIN p USING (houseid) LEFT JOIN v USING (houseid)
WHERE COALESCE(COALESCE(p.person_rows, 0) <> h.hhsize OR COALESCE(v.vehicle_rows, 0) <> h.hhvehcnt, false)
"""

CLEAN_TRIP_TABLE_SQL = """
WITH d AS (SELECT DISTINCT * REPLACE (rtrim(houseid) AS houseid, rtrim(personid) AS personid,
                                      rtrim(tdtrpnum) AS tdtrpnum, rtrim(vehid) AS vehid) FROM trips),
k AS (SELECT houseid, personid, tdtrpnum FROM d GROUP BY 1, 2, 3 HAVING COUNT(*) = 1)
SELECT d.houseid, d.personid, d.tdtrpnum, d.vehid, d.tdaydate, d.trpmiles FROM d JOIN k USING (houseid, personid, tdtrpnum)
"""


# --- jobs over a dataset folder -----------------------------------------------------------

def survey_schema_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_schema_violations(read_survey(spark, data_dir))


def survey_key_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_key_violations(read_survey(spark, data_dir))


def survey_orphan_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_survey(spark, data_dir)
    return survey_orphan_rows(s["households"], s["persons"], s["vehicles"], s["trips"])


def trip_month_mismatches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_survey(spark, data_dir, ("trips", "vehicles", "households"))
    return trip_month_mismatches(s["trips"], s["vehicles"], s["households"])


def households_without_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return households_without_trips(read_table(spark, data_dir, "households"),
                                    read_table(spark, data_dir, "trips"))


def household_roster_consistency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_survey(spark, data_dir, ("households", "persons", "vehicles"))
    return household_roster_consistency(s["households"], s["persons"], s["vehicles"])


def clean_trip_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the clean and quarantine tables to a fresh shared folder and returns the clean rows."""
    folders = write_clean_trip_table(read_table(spark, data_dir, "trips"),
                                     fresh_work_dir(spark, "clean-trips"))
    return spark.read.parquet(folders["trips_clean"]).select(
        "houseid", "personid", "tdtrpnum", "vehid", "tdaydate", "trpmiles")

