"""What taps tell about accounts and about wet days."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Nobody boards buses of two routes less than so many seconds apart.
CLASH_SEC = 300

WET = ("precipitation", "rain", "snow")


def shared_accounts(cleaned: DataFrame, clash_sec: int = CLASH_SEC) -> DataFrame:
    """Accounts that several people must be using at once, with their taps.

    A tap clashes when the account has a tap on another route less than ``clash_sec`` earlier
    or later that day. Case and outer blanks make no other route. An account's day is first
    reduced to one row per second with its first and last route name, so even an account with
    most of all taps leaves at most one row for each second of a day to a task."""
    route = F.lower(F.trim("route"))
    seconds = cleaned.groupBy("user_id", "start_date", "start_sec").agg(
        F.count(F.lit(1)).alias("taps"), F.min(route).alias("low"), F.max(route).alias("high")
    )
    near = Window.partitionBy("user_id", "start_date").orderBy("start_sec").rangeBetween(1 - clash_sec, clash_sec - 1)
    clash = F.min("low").over(near) != F.max("high").over(near)
    totals = seconds.withColumn("clash", clash).groupBy("user_id").agg(
        F.sum("taps").alias("taps"), F.sum(F.when(F.col("clash"), F.col("taps"))).alias("clashes")
    )
    return totals.where("clashes > 0").withColumn("share", F.col("clashes") / F.col("taps"))


def precipitation_effect(ridership: DataFrame, weather: DataFrame) -> DataFrame:
    """Taps of each route on wet days beside its dry days of the same month and weekday.

    ``ridership`` has route, start_date and taps. A day is dry when precipitation, rain and
    snow are all known to be zero. Wet days without such dry days are left out."""
    days = weather.groupBy("date").agg(*(F.avg(c).alias(c) for c in WET))
    dry = reduce(lambda a, b: a & b, (F.col(c) <= 0 for c in WET))
    rows = ridership.join(days, ridership["start_date"] == days["date"]).select(
        "route",
        F.trunc("date", "month").alias("month"),
        F.dayofweek("date").alias("weekday"),
        "taps",
        F.coalesce(dry, F.lit(False)).alias("dry"),
        *WET,
    )
    like = ["route", "month", "weekday"]
    expected = rows.where("dry").groupBy(*like).agg(F.avg("taps").alias("expected"))
    conditions = F.array_compact(F.array(*(F.when(F.col(c) > 0, F.lit(c)) for c in WET)))
    wet = rows.withColumn("condition", F.explode(conditions)).join(expected, like)
    return (
        wet.groupBy("route", "condition")
        .agg(F.count(F.lit(1)).alias("days"), F.avg("taps").alias("mean_taps"), F.avg("expected").alias("expected_taps"))
        .withColumn("ratio", F.col("mean_taps") / F.col("expected_taps"))
    )
