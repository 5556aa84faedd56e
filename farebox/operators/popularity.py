"""Prediction of a route-day's popularity label from route, calendar and weather."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.schemas import WEATHER_MEASURES

_CALENDAR = ["route", "weekday", "month"]


def _features(days: DataFrame) -> DataFrame:
    """The columns the model reads; a measure without a value stands as 0 beside a mark of its own."""
    return days.withColumns(
        {
            "weekday": F.dayofweek("date").cast("string"),
            "month": F.month("date").cast("string"),
            **{f"{m}_known": F.col(m).isNotNull().cast("double") for m in WEATHER_MEASURES},
            **{m: F.coalesce(F.col(m), F.lit(0.0)) for m in WEATHER_MEASURES},
        }
    )


def fit_popularity_model(training: DataFrame, path: str) -> None:
    """Fits the label ``actual`` of the training days (route, date, measures) and stores the model.

    A softmax regression over the route, the weekday, the month and the weather: the route's own
    weights carry how often it had each label, so its usual label is what a plain day gets."""
    indexed, coded = [f"{c}_index" for c in _CALENDAR], [f"{c}_code" for c in _CALENDAR]
    label = StringIndexer(inputCol="actual", outputCol="label").fit(training)
    inputs = [*coded, *WEATHER_MEASURES, *(f"{m}_known" for m in WEATHER_MEASURES)]
    steps = [
        StringIndexer(inputCols=_CALENDAR, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=coded),
        VectorAssembler(inputCols=inputs, outputCol="features"),
        LogisticRegression(family="multinomial", regParam=1e-3),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=label.labels),
    ]
    Pipeline(stages=steps).fit(label.transform(_features(training))).write().save(path)


def predict_popularity(days: DataFrame, path: str) -> DataFrame:
    """``days`` and ``predicted``, the label that the model stored at ``path`` gives them."""
    model = PipelineModel.load(path)
    return model.transform(_features(days)).select(*days.columns, "predicted")
