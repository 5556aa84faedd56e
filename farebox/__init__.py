"""farebox: transit ridership analytics on Spark.

The package turns a transit app's raw tap log, a timetable workbook read
cell by cell, and a daily weather export into cleaned taps, boarding
stops, an enriched trip fact table and the reports, rider segments,
weather drivers and demand forecasts built on it.

Layout:

- ``functions``  column expressions: clock and date parsing, calendar
  attributes, rounding and binning.
- ``sources``    readers with explicit schemas, and table writers.
- ``operators``  DataFrame -> DataFrame steps (cleaning, timetable repair,
  boarding-stop inference, enrichment, reports, segmentation, weather
  drivers, forecasting).
- ``plans``      the jobs: each takes ``(spark, data_dir)``, reads the raw
  tables from ``data_dir`` and returns a DataFrame.
- ``streaming``  the continuous and incremental forms of the cleaning and
  ridership jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
