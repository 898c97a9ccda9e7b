"""Fixed values of the reports.

These numbers define the published report: changing any of them changes its
results, so every report takes them as keyword defaults rather than burying them
in expressions.
"""

# US households represented by the survey sample.
US_HOUSEHOLDS = 117_538_000

# Million metric tons of CO2 released per gallon of gasoline burned.
CO2_MMT_PER_GALLON = 8.887e-9

# Miles per kWh for each mile per gallon of rated fuel economy (electric equivalence).
MILES_PER_KWH_PER_MPG = 0.090634441

# First and last month (YYYYMM, both included) of the survey period the emission reports cover.
REPORT_FIRST_MONTH = 200803
REPORT_LAST_MONTH = 200904

# Days the reports count for each survey month, 200803 to 200904 in order. August to
# December 2008 are off by one against the calendar; the reports keep the list as published.
REPORT_MONTH_DAYS = (31, 30, 31, 30, 31, 30, 31, 30, 31, 30, 31, 28, 31, 30)

# Daily-distance and trip-length thresholds in miles: 5, 10, ..., 100.
DISTANCE_THRESHOLDS = tuple(range(5, 105, 5))

# Electric ranges in miles of the plug-in hybrid and the electric vehicle scenarios.
PLUGIN_HYBRID_RANGES = (20, 40, 60)
ELECTRIC_VEHICLE_RANGES = (84, 107, 208, 270)

# Energy series codes the reports read.
TRANSPORT_TOTAL_SERIES = "TEACEUS"
GRID_CO2_SERIES = "TXEIEUS"
GRID_GENERATION_SERIES = "ELETPUS"
MIX_CO2_SERIES = "NNEIEUS"
MIX_GENERATION_SERIES = ("NUETPUS", "NGETPUS", "WYETPUS")

# The alternative-mix report pairs survey month m with energy period m + 598 and reads
# only periods of this year.
MIX_PERIOD_OFFSET = 598
MIX_YEAR = 2014
