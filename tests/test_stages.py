"""Shared stages follow their raw tables."""

from __future__ import annotations

import shutil

import pandas as pd

from farebox.plans import ridership
from farebox.plans.stages import reset_stages, stages


def test_new_data_in_a_folder_is_read(spark, odd_dir, tmp_path):
    for table in ("tap_log", "timetable_cells", "weather_daily"):
        shutil.copyfile(f"{odd_dir}/{table}.parquet", tmp_path / f"{table}.parquet")
    folder = str(tmp_path)
    before = ridership.daily_route_ridership(spark, folder).toPandas()["taps"].sum()
    assert stages(spark, folder) is stages(spark, folder)
    taps = pd.read_parquet(f"{odd_dir}/tap_log.parquet", dtype_backend="pyarrow")
    fewer = taps.head(len(taps) // 2)
    fewer.to_parquet(tmp_path / "tap_log.parquet", coerce_timestamps="us")
    after = ridership.daily_route_ridership(spark, folder).toPandas()["taps"].sum()
    assert 0 < after < before


def teardown_module(module):
    reset_stages()
