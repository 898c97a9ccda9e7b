"""Run the six survey reports in one job and store each as a table.

The reports stay independent - each stored table equals that report run alone - but
the emission reports share their most expensive input: distinct trips collapsed to
vehicle-days and joined to mpg are computed once and checkpointed to the shared
checkpoint folder, so the four emission reports read the trip table once between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripwise.operators.survey import distinct_trips, distinct_vehicles, vehicle_day_mpg
from tripwise.plans import emissions, travel
from tripwise.session import checkpoint_dir, fresh_work_dir
from tripwise.sources.sinks import TableGroupWriter
from tripwise.sources.tables import read_energy, read_survey

REPORTS = ("daily_distance_distribution", "fuel_economy_by_trip_length", "household_emissions_share",
           "plugin_hybrid_savings", "electric_vehicle_savings", "alternative_grid_savings")

SUMMARY_SCHEMA = T.StructType([T.StructField("report", T.StringType()),
                               T.StructField("rows", T.LongType())])


def run_all_reports(spark: SparkSession, survey: dict[str, DataFrame], energy: dict[str, DataFrame],
                    target_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Write the six reports under ``target_dir`` and return (report, rows) for each.

    Existing report tables fail the run unless ``mode="overwrite"``; a rerun of an
    unfinished run writes only the reports that are missing.
    """
    households, trips, vehicles = survey["households"], survey["trips"], survey["vehicles"]
    electricity, generation = energy["energy_co2_electricity"], energy["energy_generation"]
    transport = energy["energy_co2_transport"]
    group = TableGroupWriter(spark, target_dir, REPORTS, mode, [*survey.values(), *energy.values()])
    pending = group.prepare()
    shared: dict[str, DataFrame] = {}

    def vehicle_days() -> DataFrame:
        if "vdm" not in shared:
            checkpoint_dir(spark)
            shared["vdm"] = vehicle_day_mpg(distinct_trips(trips), distinct_vehicles(vehicles)).checkpoint()
        return shared["vdm"]

    builders = {
        "daily_distance_distribution": lambda: travel.daily_distance_distribution(trips),
        "fuel_economy_by_trip_length": lambda: travel.fuel_economy_by_trip_length_report(trips, vehicles),
        "household_emissions_share": lambda: emissions.household_emissions_share(
            households, trips, vehicles, transport, vehicle_days_mpg=vehicle_days()),
        "plugin_hybrid_savings": lambda: emissions.plugin_hybrid_savings(
            households, trips, vehicles, electricity, generation, vehicle_days_mpg=vehicle_days()),
        "electric_vehicle_savings": lambda: emissions.electric_vehicle_savings(
            households, trips, vehicles, electricity, generation, vehicle_days_mpg=vehicle_days()),
        "alternative_grid_savings": lambda: emissions.alternative_grid_savings(
            households, trips, vehicles, electricity, generation, vehicle_days_mpg=vehicle_days()),
    }
    for name in pending:
        group.write(name, builders[name]())
    group.finish()
    rows = [(name, spark.read.parquet(group.table_dir(name)).count()) for name in REPORTS]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def run_all_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the six reports of a dataset folder into a fresh shared folder."""
    return run_all_reports(spark, read_survey(spark, data_dir), read_energy(spark, data_dir),
                           fresh_work_dir(spark, "reports"))
