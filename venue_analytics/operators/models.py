"""Forecasts, churn scores and client segments.

Series are aggregated per club and day first (bounded by the calendar), so
the models train on small frames; client features are one row per client,
built with grouped aggregations.  Training uses Spark ML estimators, which run
distributed over the feature rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics.functions.text import visit_type
from venue_analytics.operators.flatten import distinct_documents
from venue_analytics.functions.time import event_ts
from venue_analytics.session import staged

# Weeks of history whose same-weekday values give a forecast.
FORECAST_WEEKS = 13


def daily_series(daily: DataFrame, until: dt.date) -> DataFrame:
    """Complete (club, date, y) series from each club's first day to ``until``; gaps are 0."""
    known = daily.where(F.col("date") <= F.lit(until))
    firsts = known.groupBy("club_id").agg(F.min("date").alias("first"))
    grid = firsts.select("club_id", F.explode(F.sequence("first", F.lit(until))).alias("date"))
    return (grid.join(known, ["club_id", "date"], "left")
            .select("club_id", "date", F.coalesce(F.col("y").cast("double"), F.lit(0.0)).alias("y")))


def seasonal_median_forecast(daily: DataFrame, start: dt.date, end: dt.date,
                             active_before: dt.date, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Forecast each day as the median of the same weekday over the last ``weeks`` weeks.

    ``daily`` holds (club_id, date, y) observations; history is everything
    before ``start``.  Clubs with observations before ``active_before`` get a
    row for every date from ``start`` to ``end``.  The median is robust to
    the single busy or empty days that dominate absolute error.
    """
    last = start - dt.timedelta(days=1)
    series = daily_series(daily, last)
    recent = series.where(F.col("date") > F.lit(last - dt.timedelta(days=7 * weeks)))
    profile = (recent.groupBy("club_id", F.dayofweek("date").alias("wd"))
               .agg(F.median("y").alias("predicted")))
    clubs = (daily.where(F.col("date") < F.lit(active_before)).select("club_id").distinct())
    days = clubs.select("club_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    out = days.join(profile, (days.club_id == profile.club_id) & (F.dayofweek(days.date) == profile.wd), "left")
    return out.select(days.club_id, days.date,
                      F.greatest(F.coalesce(F.col("predicted"), F.lit(0.0)), F.lit(0.0)).alias("predicted"))


def churn_features(visits: DataFrame, sale_docs: DataFrame, cutoff: dt.date) -> DataFrame:
    """One row per client with at least 3 visits before ``cutoff``; only earlier data is used."""
    before = visits.where(F.col("dt_entry") < F.lit(cutoff).cast("timestamp_ntz"))
    day = F.to_date("dt_entry")
    gap = F.datediff(F.lit(cutoff), day)
    vt = visit_type("nomenklature_name")
    feats = (before.groupBy(F.col("id_client").alias("client_id"))
             .agg(F.count(F.lit(1)).alias("visits"),
                  F.min(gap).alias("recency"), F.max(gap).alias("tenure"),
                  F.sum(F.when(gap <= 30, 1).otherwise(0)).alias("v30"),
                  F.sum(F.when(gap <= 90, 1).otherwise(0)).alias("v90"),
                  F.sum(F.when(gap <= 180, 1).otherwise(0)).alias("v180"),
                  F.countDistinct("id_club").alias("clubs"),
                  F.countDistinct(day).alias("days"),
                  F.avg("duration").alias("avg_minutes"),
                  F.avg(F.when(vt == "full", 1.0).otherwise(0.0)).alias("full_share"),
                  F.avg(F.when(vt == "season", 1.0).otherwise(0.0)).alias("season_share"))
             .where(F.col("visits") >= 3))
    docs = distinct_documents(sale_docs).where(
        F.col("client_id").isNotNull() & (event_ts("datetime") < F.lit(cutoff).cast("timestamp_ntz")))
    spend = (docs.groupBy("client_id")
             .agg(F.count(F.lit(1)).alias("receipts"), F.sum("total_amount").cast("double").alias("spend")))
    return (feats.join(spend, "client_id", "left").fillna(0.0, subset=["receipts", "spend"])
            .withColumn("visit_rate", F.col("visits") / (F.col("tenure") + F.lit(1))))


CHURN_FEATURES = ["visits", "recency", "tenure", "v30", "v90", "v180", "clubs", "days", "avg_minutes",
                  "full_share", "season_share", "receipts", "spend", "visit_rate"]


def churn_scores(visits: DataFrame, sale_docs: DataFrame, cutoff: dt.date,
                 is_training: F.Column, seed: int = 7) -> DataFrame:
    """Probability that a regular client does not return on or after ``cutoff``.

    A gradient-boosted tree classifier learns from the clients selected by
    ``is_training`` (labels: no visit from ``cutoff`` on) and scores everyone
    eligible.  Features are stored first, as training reads them many times.
    """
    feats = churn_features(visits, sale_docs, cutoff)
    returned = (visits.where(F.col("dt_entry") >= F.lit(cutoff).cast("timestamp_ntz"))
                .select(F.col("id_client").alias("client_id")).distinct().withColumn("back", F.lit(1)))
    labelled = staged(feats.join(returned, "client_id", "left")
                      .withColumn("label", F.when(F.col("back").isNull(), 1.0).otherwise(0.0)), "client-features")
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, seed=seed)])
    model = pipe.fit(labelled.where(is_training))
    scored = model.transform(labelled)
    return scored.select("client_id", vector_to_array("probability")[1].alias("churn_probability"))


def client_segments(visits: DataFrame, sale_docs: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """Behavioural segments of clients (k-means over standardised visit and spend features).

    Visits, days and spend count by their logarithm; spend below zero counts like as much spend, with its sign.
    """
    day = F.to_date("dt_entry")
    vt = visit_type("nomenklature_name")
    feats = (visits.groupBy(F.col("id_client").alias("client_id"))
             .agg(F.count(F.lit(1)).alias("visits"), F.countDistinct(day).alias("days"),
                  F.avg("duration").alias("avg_minutes"),
                  F.avg(F.when(vt == "full", 1.0).otherwise(0.0)).alias("full_share"),
                  F.avg(F.when(vt == "season", 1.0).otherwise(0.0)).alias("season_share"),
                  F.countDistinct("id_club").alias("clubs")))
    spend = (distinct_documents(sale_docs).where(F.col("client_id").isNotNull())
             .groupBy("client_id").agg(F.sum("total_amount").cast("double").alias("spend")))
    feats = feats.join(spend, "client_id", "left").fillna(0.0, subset=["spend"])
    cols = ["visits", "days", "avg_minutes", "full_share", "season_share", "clubs", "spend"]
    logs = {c: F.signum(c) * F.log1p(F.abs(F.col(c).cast("double"))) for c in ["visits", "days", "spend"]}
    feats = staged(feats.withColumns(logs), "client-features")
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed)])
    model = pipe.fit(feats)
    return model.transform(feats).select("client_id", F.col("segment").cast("int").alias("segment"),
                                         *[F.round(F.col(c), 4).alias(c) for c in cols])
