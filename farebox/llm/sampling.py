"""Bounded samples of tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANGE = 2**40


def draw(rows: DataFrame, key: str, most: int, by: str | None = None) -> DataFrame:
    """Up to ``most`` rows, or ``most`` for each value of ``by``, chosen by a hash of ``key``.

    The rows are counted first; then a range of hash values just wide enough is
    read, so what tasks send on doesn't grow with the table. ``by`` must have few
    values; rows where it is null are left out."""
    place = F.pmod(F.xxhash64(key), F.lit(_RANGE))
    margin = most + 5 * most**0.5 + 10
    if by is None:
        total = max(rows.count(), 1)
        return rows.where(place < min(_RANGE, int(_RANGE * margin / total))).orderBy(place, key).limit(most)
    rows = rows.where(F.col(by).isNotNull())
    bounds = [x for r in rows.groupBy(by).count().collect() for x in (F.lit(r[by]), F.lit(min(_RANGE, int(_RANGE * margin / r["count"]))))]
    if not bounds:
        return rows
    ranked = Window.partitionBy(by).orderBy(place, key)
    near = rows.where(place < F.create_map(*bounds)[F.col(by)])
    return near.withColumn("_n", F.row_number().over(ranked)).where(F.col("_n") <= most).drop("_n")
