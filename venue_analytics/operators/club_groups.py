"""Weekly results of groups of clubs that are chosen by a word in their name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics.functions.time import event_ts, floor_div, week_start
from venue_analytics.operators.flatten import distinct_documents

MONEY = "decimal(18,2)"


def clubs_by_name(clubs: DataFrame, words: list[str]) -> DataFrame:
    """(club_group, club_id) for every word that a club's name contains, in any case."""
    groups = F.explode(F.array(*[F.lit(w) for w in words]))
    return (clubs.select("club_id", "club_name", groups.alias("club_group"))
            .where(F.contains(F.lower("club_name"), F.lower("club_group"))).select("club_group", "club_id").distinct())


def club_group_weekly(visits: DataFrame, sale_docs: DataFrame, refund_docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Visits, people, hours and money per group and week.

    Repeated visits and documents count once, and so does a client of several
    clubs of a group.  Clients are new in the week of their first visit to the group.
    """
    key = ["club_group", "week"]
    stays = (visits.select(F.col("id_club").alias("club_id"), "id_client", "dt_entry", "dt_exit", "duration").distinct()
             .join(groups, "club_id").groupBy(*key[:1], week_start("dt_entry").alias("week"), "id_client")
             .agg(F.count(F.lit(1)).alias("visits"), F.sum("duration").alias("minutes")))
    attended = stays.groupBy(*key).agg(F.sum("visits").alias("visits"), F.count("id_client").alias("clients"),
                                       F.sum("minutes").alias("minutes"))
    arrived = (stays.where(F.col("id_client").isNotNull()).groupBy("club_group", "id_client").agg(F.min("week").alias("week"))
               .groupBy(*key).agg(F.count(F.lit(1)).alias("new_clients")))

    def money(docs: DataFrame, name: str) -> DataFrame:
        dated = distinct_documents(docs).select("club_id", week_start(event_ts("datetime")).alias("week"), "total_amount")
        return (dated.where(F.col("week").isNotNull()).join(groups, "club_id").groupBy(*key)
                .agg(F.sum("total_amount").alias(name)))

    parts = [attended, arrived, money(sale_docs, "gross"), money(refund_docs, "refunded")]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c)
    rows = rows.groupBy(*key).agg(*[total(c, "long") for c in ("visits", "clients", "new_clients", "minutes")],
                                  total("gross", MONEY), total("refunded", MONEY))
    net = (F.col("gross") - F.col("refunded")).cast(MONEY)
    return rows.select(*key, "visits", "clients", "new_clients", floor_div("minutes", 60).alias("hours"), "gross", "refunded",
                       net.alias("net"), F.when(F.col("visits") > 0, net.cast("double") / F.col("visits")).alias("avg_bill"))
