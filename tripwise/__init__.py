"""Travel-survey and energy-statistics analytics on Spark.

The package turns a household travel survey (households, persons, vehicles,
trips) and three monthly energy-statistics files (power-sector CO2, transport
CO2, net generation) into typed tables and reports: how far people travel in a
day, how fuel economy varies with trip length, the household share of
transport CO2, and how CO2 would change if household vehicles were plug-in
hybrids or electric cars.

Every report is a function from DataFrames to a DataFrame built from built-in
Spark expressions, so the same code runs on a laptop sample or a cluster.

Subpackages:

* ``functions`` - column expressions (id normalisation, month keys, energy value
  parsing, unit conversions, month lengths).
* ``sources`` - declared schemas, table readers, CSV readers and table sinks.
* ``operators`` - reusable DataFrame operators the reports share.
* ``plans`` - the reports, data-quality checks and loading jobs.
* ``streaming`` - Structured Streaming versions of the trip-driven reports.
"""

__version__ = "0.1.0"
