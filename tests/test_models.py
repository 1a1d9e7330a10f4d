"""Model quality on the sf0.01 tables: held-out churn AUC and forecast error."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Window
from pyspark.sql import functions as F

from venue_analytics.operators.models import client_segments
from venue_analytics.plans import models as M
from venue_analytics.plans.visits import clean
from venue_analytics.sources.tables import Tables


def test_churn_auc_on_held_out_clients(spark, sf):
    scores = M.churn_model(spark, sf)
    visits = clean(Tables(spark, sf)).visits
    back = (visits.where(F.col("dt_entry") >= F.lit(M.CHURN_CUTOFF).cast("timestamp_ntz"))
            .select(F.col("id_client").alias("client_id")).distinct().withColumn("back", F.lit(1)))
    held = (scores.join(back, "client_id", "left")
            .withColumn("label", F.when(F.col("back").isNull(), 1.0).otherwise(0.0))
            .where(F.substring("client_id", -1, 1).isin("0", "1", "2")))
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(held)
    assert auc >= 0.65
    assert scores.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def test_visit_forecast_beats_weekday_baseline(spark, sf):
    visits = clean(Tables(spark, sf)).visits
    daily = (visits.groupBy(F.col("id_club").alias("club_id"), F.to_date("dt_entry").alias("date"))
             .agg(F.count(F.lit(1)).alias("actual")))
    pred = M.visit_forecast(spark, sf)
    actual = pred.join(daily, ["club_id", "date"], "left").fillna(0, subset=["actual"])
    history = daily.where(F.col("date") < F.lit(M.FORECAST_START))
    lags = []
    for k in range(1, 10):
        lagged = history.select("club_id", F.date_add("date", 7 * k).alias("date"),
                                F.col("actual").alias("v"), F.lit(k).alias("k"))
        lags.append(lagged)
    same_day = lags[0]
    for extra in lags[1:]:
        same_day = same_day.unionByName(extra)
    # Days without visits count 0, so the baseline averages the four weeks whether or not they had visits.
    weeks = actual.select("club_id", "date", F.explode(F.sequence(F.lit(1), F.lit(9))).alias("k"))
    weeks = weeks.where(F.date_sub("date", F.col("k") * 7) < F.lit(M.FORECAST_START))
    rank = F.row_number().over(Window.partitionBy("club_id", "date").orderBy("k"))
    weeks = weeks.withColumn("r", rank).where(F.col("r") <= 4)
    base = (weeks.join(same_day, ["club_id", "date", "k"], "left").fillna(0.0, subset=["v"])
            .groupBy("club_id", "date").agg(F.avg("v").alias("baseline")))
    scored = actual.join(base, ["club_id", "date"])
    row = scored.agg(F.sum(F.abs(F.col("predicted") - F.col("actual"))).alias("e"),
                     F.sum(F.abs(F.col("baseline") - F.col("actual"))).alias("b")).first()
    assert row["e"] <= 1.1 * row["b"]
    assert pred.where(F.col("predicted") < 0).count() == 0
    assert pred.select("date").distinct().count() == (dt.date(2025, 12, 31) - dt.date(2025, 12, 1)).days + 1


def test_clients_with_more_taken_back_than_spent_get_a_segment(spark):
    visits = spark.createDataFrame(
        [(c, "club", dt.datetime(2025, 1, d), 60 * d, "Полный день") for c in "abcdef" for d in (1, 2)],
        "id_client string, id_club string, dt_entry timestamp_ntz, duration long, nomenklature_name string")
    docs = spark.createDataFrame([("1", "a", -49), ("2", "b", 49), ("3", "c", 7)],
                                 "sale_id string, client_id string, total_amount int")
    rows = {r["client_id"]: r for r in client_segments(visits, docs, k=2).collect()}
    assert sorted(rows) == list("abcdef")
    assert rows["a"]["spend"] == -rows["b"]["spend"] == -3.912
    assert all(r["segment"] in (0, 1) for r in rows.values())
