"""Column expressions used by the operators: all built from Spark's own
functions, so they stay inside whole-stage code generation."""

from meteolake.functions.cleaning import (
    CLEAR_SKY, DATETIME_PATTERN, blank_text, clear_flag, finite, measure_problem,
    normalize_city, parse_decimal, parse_utc_datetime, rescale_temperature, zero_to_null,
)
from meteolake.functions.calendar import calendar_fields, to_local_time
from meteolake.functions.geodesy import (
    EARTH_RADIUS_KM, chord_for_km, great_circle_km, unit_vector,
)
