"""CSV files keep every value, on texts made up to be hard to store."""

from __future__ import annotations

from collections import Counter
from itertools import product

from farebox.config import work_dir
from farebox.sources import read_csv, read_tap_log, write_csv

HARD = [None, "", " ", "  a ", "007", '"', '""', '"a"', "a,b", "a\\", "\\\"", "a\nb", "\n", "\r", "a\r\nb", "é漢\U0001f600", "NaN", "null", "\\N", "\t", "#x", "\x00", ","]


def test_every_text_comes_back(spark):
    rows = [(k, a, b, k / 7 if k % 3 else None) for k, (a, b) in enumerate(product(HARD, HARD))] + [(None,) * 4] * 2
    table = spark.createDataFrame(rows, "n int, a string, b string, d double")
    path = work_dir(spark, "csv_test")
    write_csv(table, path)
    assert Counter(map(tuple, read_csv(spark, path, table.schema).collect())) == Counter(rows)


def test_the_tap_log_can_come_as_csv(spark, odd_dir):
    folder, log = work_dir(spark, "csv_log_test"), read_tap_log(spark, odd_dir)
    write_csv(log, f"{folder}/tap_log.csv")
    again = read_tap_log(spark, folder, fmt="csv")
    assert again.schema == log.schema and again.exceptAll(log).isEmpty() and log.exceptAll(again).isEmpty()
