"""Readers of the raw exports (explicit schemas, no inference) and table writers."""

from farebox.sources.taps import read_tap_log
from farebox.sources.timetable import read_timetable_cells
from farebox.sources.weather import load_weather, read_weather_export
from farebox.sources.sinks import read_csv, write_csv, write_partitioned

__all__ = [
    "read_tap_log",
    "read_timetable_cells",
    "load_weather",
    "read_weather_export",
    "read_csv",
    "write_csv",
    "write_partitioned",
]
