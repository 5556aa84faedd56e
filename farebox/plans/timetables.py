"""Jobs over the timetable workbooks that depots upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.config import write_and_reload
from farebox.operators.timetable import repair_workbook_cells
from farebox.sources.workbooks import cells_to_workbooks, read_timetable_files, workbook_cells

CELL_COLUMNS = ["file_id", "sheet", "row_num", "col_num", "cell"]


def _scanned(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_and_reload(workbook_cells(read_timetable_files(spark, data_dir)), spark, "timetable_workbook_cells")


def timetable_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells of all uploaded workbooks, as a written table."""
    return _scanned(spark, data_dir).where("problem is null").select(*CELL_COLUMNS)


def unreadable_timetable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uploaded files that are no readable workbook, with the reason."""
    return _scanned(spark, data_dir).where("problem is not null").select("file_id", "path", "problem")


def repaired_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readable workbook written anew with repaired afternoon times: file_id, path, content."""
    cells = _scanned(spark, data_dir).where("problem is null")
    return write_and_reload(cells_to_workbooks(repair_workbook_cells(cells)), spark, "repaired_workbooks")


def timetable_workbook_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells of the repaired workbooks, as read back from them."""
    return workbook_cells(repaired_workbooks(spark, data_dir)).select(*CELL_COLUMNS)
