"""One record per person or household, from clusters of client ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics.functions.time import parse_local_ts

NAMES = ["surname", "name", "patronymic", "birthday"]


def person_master(raw_visits: DataFrame, clusters: DataFrame, lifetime: DataFrame) -> DataFrame:
    """Merged ids, newest known details, visits and spend per cluster.

    Details come from the newest row that has them, by arrival time, visit id and
    text; the four name columns come from one row.  Rows are reduced per client id first,
    so a card that many visitors share is never gathered in one task.
    """
    arrival = parse_local_ts("date_of_arrival")
    newest = lambda known, *columns: F.max(F.when(known, F.struct("arrival", "visit_id", *columns)))
    written = lambda c: F.coalesce(F.col(c).rlike(r"(?U)\S"), F.lit(False))
    rows = raw_visits.withColumn("arrival", arrival)
    by_client = rows.groupBy("client_id").agg(
        newest(F.col("surname").isNotNull() & F.col("name").isNotNull(), *NAMES).alias("who"),
        newest(written("email"), "email").alias("mail"), newest(written("phone"), "phone").alias("call"),
        F.min("arrival").alias("first"), F.max("arrival").alias("last"))
    people = (clusters.join(by_client, "client_id").join(lifetime.select("client_id", "net"), "client_id", "left")
              .groupBy(F.col("cluster_id").alias("person_id"))
              .agg(F.max("cluster_size").alias("n_ids"), F.max("who").alias("who"), F.max("mail").alias("mail"),
                   F.max("call").alias("call"), F.to_date(F.min("first")).alias("first_visit"),
                   F.to_date(F.max("last")).alias("last_visit"),
                   F.coalesce(F.sum("net"), F.lit(0)).cast("decimal(18,2)").alias("net_spend")))

    def distinct_per_person(column: str, name: str) -> DataFrame:
        pairs = raw_visits.select("client_id", column).distinct().join(clusters.select("client_id", "cluster_id"), "client_id")
        return (pairs.select(F.col("cluster_id").alias("person_id"), column).distinct()
                .groupBy("person_id").agg(F.count(column).alias(name)))

    return (people.join(distinct_per_person("club_id", "clubs"), "person_id").join(distinct_per_person("visit_id", "visits"), "person_id")
            .select("person_id", "n_ids", *[F.col(f"who.{c}").alias(c) for c in NAMES], F.col("mail.email").alias("email"),
                    F.col("call.phone").alias("phone"), "clubs", "visits", "first_visit", "last_visit", "net_spend"))
