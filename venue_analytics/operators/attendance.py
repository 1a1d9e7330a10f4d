"""Who comes back and what they spend: client growth by week, receipts within visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.functions.text import visit_type
from venue_analytics.functions.time import event_ts, month_start, week_start
from venue_analytics.operators.flatten import distinct_documents


def weekly_client_growth(visits: DataFrame) -> DataFrame:
    """Active, new, returned and lost clients per club and week, weeks without visits included.

    A client is one row per week after the first step, so a card with very
    many visits weighs no more than any other; windows span a client's or a
    club's weeks only.  Visits without a client id count no client.
    """
    weeks = (visits.select(F.col("id_club").alias("club_id"), "id_client", week_start("dt_entry").alias("week"))
             .distinct())
    by_client = Window.partitionBy("club_id", "id_client").orderBy("week")
    seen = (weeks.where(F.col("id_client").isNotNull())
            .withColumn("before", F.lag("week").over(by_client))
            .withColumn("after", F.lead("week").over(by_client)))
    next_week = F.date_add("week", 7)
    is_new = F.col("before").isNull()
    arrived = seen.groupBy("club_id", "week").agg(
        F.count(F.lit(1)).alias("active"), F.count_if(is_new).alias("new_clients"),
        F.count_if(F.date_add("before", 7) < F.col("week")).alias("returned"))
    left = (seen.where(F.col("after").isNull() | (F.col("after") > next_week))
            .groupBy("club_id", next_week.alias("week")).agg(F.count(F.lit(1)).alias("lost")))
    calendar = weeks.groupBy("club_id").agg(
        F.explode(F.sequence(F.min("week"), F.max("week"), F.expr("INTERVAL 7 DAYS"))).alias("week"))
    out = (calendar.join(arrived, ["club_id", "week"], "left").join(left, ["club_id", "week"], "left")
           .fillna(0, ["active", "new_clients", "returned", "lost"]))
    return out.withColumn("client_base", F.sum("new_clients").over(Window.partitionBy("club_id").orderBy("week")))


def visit_spend(visits: DataFrame, sale_docs: DataFrame) -> DataFrame:
    """Visits, receipts and average spend per club, month and ticket type.

    A receipt belongs to the latest visit of its client that was under way.
    Both sides shrink to one row per client and second before they meet, hour
    by hour: however many visits share a guest card, an hour has 3,600 seconds.
    """
    visits = visits.distinct().select(
        F.col("id_club").alias("club_id"), F.col("id_client").alias("client_id"), "dt_entry", "dt_exit",
        visit_type("nomenklature_name").alias("visit_type"))
    hour = lambda c: F.date_trunc("hour", c)
    stays = (visits.where(F.col("dt_entry") <= F.col("dt_exit")).groupBy("club_id", "client_id", "dt_entry")
             .agg(F.max(F.struct("dt_exit", F.when(F.col("visit_type") == "full", 3)
                                 .when(F.col("visit_type") == "hours", 2).otherwise(1).alias("rank"),
                                 "visit_type")).alias("stay"))
             .select("club_id", "client_id", "dt_entry", "stay.dt_exit", "stay.visit_type",
                     F.explode(F.sequence(hour("dt_entry"), hour("stay.dt_exit"), F.expr("INTERVAL 1 HOUR"))).alias("hour")))
    paid = (distinct_documents(sale_docs).where(F.col("client_id").isNotNull())
            .groupBy("club_id", "client_id", event_ts("datetime").alias("time"))
            .agg(F.count(F.lit(1)).alias("receipts"), F.sum("total_amount").alias("spend")))
    r, s = paid.withColumn("hour", hour("time")).alias("r"), stays.alias("s")
    within = ((F.col("r.club_id") == F.col("s.club_id")) & (F.col("r.client_id") == F.col("s.client_id"))
              & (F.col("r.hour") == F.col("s.hour")) & F.col("r.time").between(F.col("s.dt_entry"), F.col("s.dt_exit")))
    placed = (r.join(s, within, "left").groupBy("r.club_id", "r.client_id", "r.time", "r.receipts", "r.spend")
              .agg(F.max(F.struct("s.dt_entry", "s.visit_type")).alias("visit")))
    receipts = (placed.groupBy("club_id", month_start(F.coalesce("visit.dt_entry", "time")).alias("month"),
                               F.coalesce("visit.visit_type", F.lit("none")).alias("visit_type"))
                .agg(F.sum("receipts").alias("receipts"), F.sum("spend").alias("spend"), F.lit(0).alias("visits")))
    counted = (visits.groupBy("club_id", month_start("dt_entry").alias("month"), "visit_type")
               .agg(F.lit(0).alias("receipts"), F.lit(0).alias("spend"), F.count(F.lit(1)).alias("visits")))
    both = receipts.unionByName(counted).groupBy("club_id", "month", "visit_type").agg(
        F.sum("visits").alias("visits"), F.sum("receipts").alias("receipts"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(18,2)").alias("spend"))
    return both.withColumn("avg_spend", F.when(F.col("visits") > 0, F.col("spend").cast("double") / F.col("visits")))
