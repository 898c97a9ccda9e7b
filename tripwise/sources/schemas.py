"""Declared schemas of the survey and energy tables.

The survey files are the household, vehicle, person and trip files of a national
household travel survey.  Each table lists its columns as declared.  ``char(n)`` text becomes ``string`` with a width check of ``n``
characters; ``smallint``, ``decimal(p,s)`` and ``double`` keep their types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Household file: each column and its declared type.
HOUSEHOLD_COLUMNS = {
    "cdivmsar": "char(2)",
    "census_d": "char(2)",
    "census_r": "char(2)",
    "cnttdhh": "char(2)",
    "drvrcnt": "smallint",
    "flag100": "char(2)",
    "hbhtnrnt": "char(2)",
    "hbhur": "char(2)",
    "hbppopdn": "char(5)",
    "hbresdn": "char(5)",
    "hhc_msa": "char(4)",
    "hhfaminc": "char(2)",
    "hhrelatd": "char(2)",
    "hhresp": "char(2)",
    "hhsize": "smallint",
    "hhstate": "char(2)",
    "hhstfips": "char(2)",
    "hhvehcnt": "smallint",
    "hh_cbsa": "char(5)",
    "hh_hisp": "char(2)",
    "hh_race": "char(2)",
    "homeown": "char(2)",
    "hometype": "char(2)",
    "houseid": "char(8)",
    "hteempdn": "char(4)",
    "hthtnrnt": "char(2)",
    "htppopdn": "char(5)",
    "htresdn": "char(5)",
    "lif_cyc": "char(2)",
    "msacat": "char(2)",
    "msasize": "char(2)",
    "numadlt": "smallint",
    "rail": "char(2)",
    "resp_cnt": "smallint",
    "scresp": "char(2)",
    "tdaydate": "char(8)",
    "travday": "char(2)",
    "urban": "char(2)",
    "urbansize": "char(2)",
    "urbrur": "char(2)",
    "varstrat": "smallint",
    "wrkcount": "smallint",
    "wthhfin": "double",
}

# Vehicle file: each column and its declared type.
VEHICLE_COLUMNS = {
    "annmiles": "decimal(14,5)",
    "bestmile": "decimal(14,5)",
    "best_edt": "char(2)",
    "best_flg": "char(2)",
    "best_out": "char(2)",
    "cdivmsar": "char(2)",
    "census_d": "char(2)",
    "census_r": "char(2)",
    "drvrcnt": "decimal(10,2)",
    "eiadmpg": "decimal(10,2)",
    "epatmpg": "decimal(14,5)",
    "epatmpgf": "char(2)",
    "flag100": "char(2)",
    "fueltype": "decimal(10,2)",
    "gscost": "decimal(10,2)",
    "gstotcst": "decimal(10,2)",
    "gsyrgal": "decimal(10,2)",
    "hbhtnrnt": "char(2)",
    "hbhur": "char(2)",
    "hbppopdn": "char(5)",
    "hbresdn": "char(5)",
    "hhc_msa": "char(4)",
    "hhfaminc": "char(2)",
    "hhsize": "decimal(10,2)",
    "hhstate": "char(2)",
    "hhstfips": "char(2)",
    "hhvehcnt": "decimal(10,2)",
    "hh_cbsa": "char(5)",
    "hh_hisp": "char(2)",
    "hh_race": "char(2)",
    "homeown": "char(2)",
    "hometype": "char(2)",
    "houseid": "char(8)",
    "hteempdn": "char(4)",
    "hthtnrnt": "char(2)",
    "htppopdn": "char(5)",
    "htresdn": "char(5)",
    "hybrid": "char(2)",
    "lif_cyc": "char(2)",
    "makecode": "char(2)",
    "modlcode": "char(3)",
    "msacat": "char(2)",
    "msasize": "char(2)",
    "numadlt": "decimal(10,2)",
    "od_read": "decimal(11,5)",
    "personid": "char(2)",
    "rail": "char(2)",
    "tdaydate": "char(8)",
    "travday": "char(2)",
    "urban": "char(2)",
    "urbansize": "char(2)",
    "urbrur": "char(2)",
    "vehage": "decimal(10,2)",
    "vehcomm": "char(2)",
    "vehid": "char(2)",
    "vehownmo": "decimal(14,5)",
    "vehtype": "char(3)",
    "vehyear": "decimal(6,2)",
    "whomain": "char(2)",
    "wrkcount": "decimal(10,2)",
    "wthhfin": "decimal(14,5)",
}

# Person file: each column and its declared type.
PERSON_COLUMNS = {
    "borninus": "char(2)",
    "carrode": "decimal(10,2)",
    "cdivmsar": "char(2)",
    "census_d": "char(2)",
    "census_r": "char(2)",
    "cnttdtr": "decimal(10,2)",
    "condnigh": "char(2)",
    "condpub": "char(2)",
    "condride": "char(2)",
    "condrive": "char(2)",
    "condspec": "char(2)",
    "condtax": "char(2)",
    "condtrav": "char(2)",
    "deliver": "decimal(6,2)",
    "diary": "char(2)",
    "disttosc": "char(2)",
    "disttowk": "decimal(10,2)",
    "driver": "char(2)",
    "drvrcnt": "decimal(10,2)",
    "dtacdt": "char(2)",
    "dtconj": "char(2)",
    "dtcost": "char(2)",
    "dtrage": "char(2)",
    "dtran": "char(2)",
    "dtwalk": "char(2)",
    "educ": "char(2)",
    "everdrov": "char(2)",
    "flag100": "char(2)",
    "flextime": "char(2)",
    "fmscsize": "decimal(10,2)",
    "frsthm": "char(2)",
    "fxdwkpl": "char(2)",
    "gcdwork": "decimal(14,5)",
    "grade": "char(2)",
    "gt1jblwk": "char(2)",
    "hbhtnrnt": "char(2)",
    "hbhur": "char(2)",
    "hbppopdn": "char(5)",
    "hbresdn": "char(5)",
    "hhc_msa": "char(4)",
    "hhfaminc": "char(2)",
    "hhresp": "char(2)",
    "hhsize": "decimal(10,2)",
    "hhstate": "char(2)",
    "hhstfips": "char(2)",
    "hhvehcnt": "decimal(10,2)",
    "hh_cbsa": "char(5)",
    "hh_hisp": "char(2)",
    "hh_race": "char(2)",
    "homeown": "char(2)",
    "hometype": "char(2)",
    "houseid": "char(8)",
    "hteempdn": "char(4)",
    "hthtnrnt": "char(2)",
    "htppopdn": "char(5)",
    "htresdn": "char(5)",
    "issue": "char(2)",
    "lif_cyc": "char(2)",
    "lsttrday": "decimal(10,2)",
    "mcused": "decimal(6,2)",
    "medcond": "char(2)",
    "medcond6": "char(2)",
    "moroften": "char(2)",
    "msacat": "char(2)",
    "msasize": "char(2)",
    "nbiketrp": "decimal(10,2)",
    "numadlt": "decimal(10,2)",
    "nwalktrp": "decimal(6,2)",
    "occat": "char(2)",
    "outcntry": "char(2)",
    "outoftwn": "char(2)",
    "payprof": "char(2)",
    "personid": "char(2)",
    "prmact": "char(2)",
    "proxy": "char(2)",
    "ptused": "decimal(6,2)",
    "purchase": "decimal(6,2)",
    "rail": "char(2)",
    "r_age": "decimal(6,2)",
    "r_relat": "char(2)",
    "r_sex": "char(2)",
    "sameplc": "char(2)",
    "schcare": "char(2)",
    "schcrim": "char(2)",
    "schdist": "char(2)",
    "schspd": "char(2)",
    "schtraf": "char(2)",
    "schtrn1": "char(2)",
    "schtrn2": "char(2)",
    "schtyp": "char(2)",
    "schwthr": "char(2)",
    "self_emp": "char(2)",
    "sfwgt": "decimal(14,5)",
    "tdaydate": "char(8)",
    "timetosc": "decimal(6,2)",
    "timetowk": "decimal(6,2)",
    "toscsize": "decimal(6,2)",
    "travday": "char(2)",
    "urban": "char(2)",
    "urbansize": "char(2)",
    "urbrur": "char(2)",
    "useintst": "char(2)",
    "usepubtr": "char(2)",
    "varstrat": "decimal(10,2)",
    "webuse": "char(2)",
    "wkfmhmxx": "decimal(6,2)",
    "wkftpt": "char(2)",
    "wkrmhm": "char(2)",
    "wkstfips": "char(2)",
    "worker": "char(2)",
    "wrkcount": "decimal(10,2)",
    "wrktime": "char(8)",
    "wrktrans": "char(2)",
    "wtperfin": "decimal(13,5)",
    "yearmile": "decimal(10,2)",
    "yrmlcap": "char(2)",
    "yrtous": "decimal(10,2)",
}

# Trip file: each column and its declared type.
TRIP_COLUMNS = {
    "awayhome": "char(2)",
    "cdivmsar": "char(2)",
    "census_d": "char(2)",
    "census_r": "char(2)",
    "driver": "char(2)",
    "drop_prk": "char(2)",
    "drvrcnt": "decimal(10,2)",
    "drvr_flg": "char(2)",
    "dweltime": "decimal(10,2)",
    "educ": "char(2)",
    "endtime": "char(4)",
    "flag100": "char(2)",
    "frsthm": "char(2)",
    "gasprice": "decimal(10,2)",
    "hbhtnrnt": "char(2)",
    "hbhur": "char(2)",
    "hbppopdn": "char(5)",
    "hbresdn": "char(5)",
    "hhc_msa": "char(4)",
    "hhfaminc": "char(2)",
    "hhmemdrv": "char(2)",
    "hhresp": "char(2)",
    "hhsize": "char(8)",
    "hhstate": "char(2)",
    "hhstfips": "char(2)",
    "hhvehcnt": "decimal(10,2)",
    "hh_cbsa": "char(5)",
    "hh_hisp": "char(2)",
    "hh_ontd": "decimal(10,2)",
    "hh_race": "char(2)",
    "homeown": "char(2)",
    "hometype": "char(2)",
    "houseid": "char(8)",
    "hteempdn": "char(4)",
    "hthtnrnt": "char(2)",
    "htppopdn": "char(5)",
    "htresdn": "char(5)",
    "intstate": "char(2)",
    "lif_cyc": "char(2)",
    "msacat": "char(2)",
    "msasize": "char(2)",
    "nonhhcnt": "decimal(10,2)",
    "numadlt": "decimal(10,2)",
    "numontrp": "decimal(10,2)",
    "ontd_p1": "char(2)",
    "ontd_p10": "char(2)",
    "ontd_p11": "char(2)",
    "ontd_p12": "char(2)",
    "ontd_p13": "char(2)",
    "ontd_p14": "char(2)",
    "ontd_p15": "char(2)",
    "ontd_p2": "char(2)",
    "ontd_p3": "char(2)",
    "ontd_p4": "char(2)",
    "ontd_p5": "char(2)",
    "ontd_p6": "char(2)",
    "ontd_p7": "char(2)",
    "ontd_p8": "char(2)",
    "ontd_p9": "char(2)",
    "outoftwn": "char(2)",
    "paytoll": "char(2)",
    "personid": "char(2)",
    "prmact": "char(2)",
    "proxy": "char(2)",
    "psgr_flg": "char(2)",
    "pubtrans": "char(2)",
    "rail": "char(2)",
    "r_age": "decimal(6,2)",
    "r_sex": "char(2)",
    "strttime": "char(4)",
    "tdaydate": "char(8)",
    "tdcaseid": "char(12)",
    "tdtrpnum": "char(12)",
    "tdwknd": "char(2)",
    "tracc1": "char(2)",
    "tracc2": "char(2)",
    "tracc3": "char(2)",
    "tracc4": "char(2)",
    "tracc5": "char(2)",
    "tracctm": "decimal(14,5)",
    "travday": "char(2)",
    "tregr1": "char(2)",
    "tregr2": "char(2)",
    "tregr3": "char(2)",
    "tregr4": "char(2)",
    "tregr5": "char(2)",
    "tregrtm": "decimal(10,2)",
    "trippurp": "char(8)",
    "trpaccmp": "decimal(6,2)",
    "trphhacc": "decimal(10,2)",
    "trphhveh": "char(2)",
    "trpmiles": "decimal(14,5)",
    "trptrans": "char(2)",
    "trvlcmin": "decimal(14,5)",
    "trvl_min": "decimal(14,5)",
    "trwaittm": "decimal(14,5)",
    "urban": "char(2)",
    "urbansize": "char(2)",
    "urbrur": "char(2)",
    "useintst": "char(2)",
    "usepubtr": "char(2)",
    "vehid": "char(2)",
    "vehtype": "char(3)",
    "vmt_mile": "decimal(14,5)",
    "whodrove": "char(2)",
    "whyfrom": "char(2)",
    "whyto": "char(2)",
    "whytrp1s": "char(2)",
    "whytrp90": "char(2)",
    "worker": "char(2)",
    "wrkcount": "decimal(14,5)",
    "wttrdfin": "char(15)",
}

SURVEY_DECLARED = {
    "households": HOUSEHOLD_COLUMNS,
    "persons": PERSON_COLUMNS,
    "vehicles": VEHICLE_COLUMNS,
    "trips": TRIP_COLUMNS,
}

# Primary keys of the survey tables.
SURVEY_KEYS = {
    "households": ("houseid",),
    "persons": ("houseid", "personid"),
    "vehicles": ("houseid", "vehid"),
    "trips": ("houseid", "personid", "tdtrpnum"),
}

# Identifier columns whose trailing blanks never count when rows are compared.
SURVEY_ID_COLUMNS = {
    "households": ("houseid",),
    "persons": ("houseid", "personid"),
    "vehicles": ("houseid", "vehid"),
    "trips": ("houseid", "personid", "tdtrpnum", "vehid"),
}

# Energy files: six fields bound by position, and declared widths of the catalog text.
ENERGY_FIELDS = ("msn", "yyyymm", "value", "column_order", "description", "unit")
ENERGY_TEXT_WIDTHS = {"msn": 10, "description": 128, "unit": 64}

# Energy input tables and the stored fact table each one loads into.
ENERGY_FACT_TABLES = {
    "energy_co2_electricity": "electricity_co2",
    "energy_co2_transport": "transport_co2",
    "energy_generation": "generation",
}
ENERGY_SOURCES = tuple(ENERGY_FACT_TABLES)


def _spark_type(declared: str) -> T.DataType:
    if declared.startswith("char("):
        return T.StringType()
    if declared == "smallint":
        return T.ShortType()
    if declared == "int":
        return T.IntegerType()
    if declared == "double":
        return T.DoubleType()
    if declared.startswith("decimal("):
        p, s = declared[len("decimal("):-1].split(",")
        return T.DecimalType(int(p), int(s))
    raise ValueError(f"unknown declared type {declared!r}")


def declared_types(table: str) -> dict[str, str]:
    """Column name to declared type (``char(8)``, ``decimal(14,5)``, ...) for a survey table."""
    return dict(SURVEY_DECLARED[table])


def survey_schema(table: str) -> T.StructType:
    """Spark schema of a survey table, columns in name order."""
    types = declared_types(table)
    return T.StructType([T.StructField(n, _spark_type(types[n]), True) for n in sorted(types)])


def text_widths(table: str) -> dict[str, int]:
    """Declared character width of each text column of a survey table."""
    return {name: int(declared[len("char("):-1])
            for name, declared in declared_types(table).items() if declared.startswith("char(")}


def spark_type_name(declared: str) -> str:
    """The Spark SQL type name a declared type is stored as."""
    return _spark_type(declared).simpleString()
