"""Column expressions built only from Spark's JVM-side functions."""
from farebox.functions.clock import (
    boarding_probe_minute,
    hour_of_day,
    parse_clock_lenient,
    parse_sunrise_hour,
    parse_tap_date,
    parse_tap_time,
)
from farebox.functions.numeric import bin_right_closed, round_half_even, safe_pct

__all__ = [
    "boarding_probe_minute",
    "hour_of_day",
    "parse_clock_lenient",
    "parse_sunrise_hour",
    "parse_tap_date",
    "parse_tap_time",
    "bin_right_closed",
    "round_half_even",
    "safe_pct",
]
