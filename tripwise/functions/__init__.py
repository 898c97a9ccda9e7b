"""Column expressions shared by the operators and reports."""

from tripwise.functions.constants import (
    CO2_MMT_PER_GALLON,
    ELECTRIC_VEHICLE_RANGES,
    MILES_PER_KWH_PER_MPG,
    MIX_PERIOD_OFFSET,
    PLUGIN_HYBRID_RANGES,
    REPORT_FIRST_MONTH,
    REPORT_LAST_MONTH,
    REPORT_MONTH_DAYS,
    DISTANCE_THRESHOLDS,
    US_HOUSEHOLDS,
)
from tripwise.functions.keys import (
    integer_code,
    month_key,
    period_matches,
    positive_vehicle_id,
    trimmed,
)
from tripwise.functions.values import (
    is_decimal_text,
    parse_energy_value,
)
from tripwise.functions.calendar import calendar_days, report_days
from tripwise.functions.conversions import (
    change_from_baseline,
    electric_co2_mmt,
    gasoline_co2_mmt,
    kwh_from_gallons,
    ratio,
)

__all__ = [
    "CO2_MMT_PER_GALLON",
    "DISTANCE_THRESHOLDS",
    "ELECTRIC_VEHICLE_RANGES",
    "MILES_PER_KWH_PER_MPG",
    "MIX_PERIOD_OFFSET",
    "PLUGIN_HYBRID_RANGES",
    "REPORT_FIRST_MONTH",
    "REPORT_LAST_MONTH",
    "REPORT_MONTH_DAYS",
    "US_HOUSEHOLDS",
    "calendar_days",
    "change_from_baseline",
    "electric_co2_mmt",
    "gasoline_co2_mmt",
    "integer_code",
    "is_decimal_text",
    "kwh_from_gallons",
    "month_key",
    "parse_energy_value",
    "period_matches",
    "positive_vehicle_id",
    "ratio",
    "report_days",
    "trimmed",
]
