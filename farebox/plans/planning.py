"""Service planning jobs: how full trips are, what rain costs, which accounts are shared, how popular a day will be."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.config import work_dir
from farebox.operators import boarding, cleaning, drivers, enrich, popularity, riding
from farebox.plans.ridership import route_day_popularity
from farebox.plans.stages import stages
from farebox.schemas import WEATHER_MEASURES


def scheduled_trip_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boardings per scheduled trip, in all and on an average service day of its route."""
    st = stages(spark, data_dir)
    return boarding.trip_boardings(st.boarded, st.repaired, st.departures)


def shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with taps on two routes at nearly the same time, and how many of their taps clash so."""
    return riding.shared_accounts(stages(spark, data_dir).cleaned)


def precipitation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's taps on wet, rainy and snowy days beside comparable dry days."""
    st = stages(spark, data_dir)
    return riding.precipitation_effect(cleaning.daily_route_ridership(st.cleaned), st.weather)


def daily_popularity_prediction(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 0) -> DataFrame:
    """Popularity label of each route-day and, on held-out dates, the label predicted for it.

    The model is fitted on the other dates only, stored, and read back to predict."""
    st = stages(spark, data_dir)
    weather = enrich.impute_weather_weekly(st.weather, st.weekly_means).groupBy("date").agg(*(F.avg(m).alias(m) for m in WEATHER_MEASURES))
    labelled = route_day_popularity(spark, data_dir).withColumnRenamed("daily_popularity", "actual")
    days = labelled.select("route", "date", "actual").join(weather, "date", "left")
    days = st.keep(drivers.train_test_split(days, test, seed, by="date"), "popularity_days")
    training, held_out = days.where("split = 'train'"), days.where("split = 'test'")
    columns = ["route", "date", "split", "actual"]
    if training.isEmpty():
        return days.select(*columns, F.lit(None).cast("string").alias("predicted"))
    path = work_dir(spark, "popularity_model")
    popularity.fit_popularity_model(training, path)
    predicted = popularity.predict_popularity(held_out, path).select(*columns, "predicted")
    return predicted.unionByName(training.select(*columns, F.lit(None).cast("string").alias("predicted")))
