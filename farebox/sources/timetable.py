"""The timetable workbook, read cell by cell.

Each sheet is one route: row 0 holds a title, row 1 the stop names left to
right in travel order, each later row one trip, and the last row usually a
footnote. The export gives one row per cell as ``(sheet, row_num, col_num,
cell)`` with the cell kept as text, so nothing about a sheet's shape has to
be known before reading it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.schemas import TIMETABLE_CELL_SCHEMA


def read_timetable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(TIMETABLE_CELL_SCHEMA).parquet(
        f"{data_dir.rstrip('/')}/timetable_cells.parquet"
    )
