"""Client jobs: identity clusters, registry checks, versions, RFM scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venue_analytics.operators import clients as C
from venue_analytics.operators import persons, receipts
from venue_analytics.plans.visits import clean
from venue_analytics.session import ensure_checkpoint_dir, staged
from venue_analytics.sources.tables import Tables


def client_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return C.client_identity_clusters(Tables(spark, folder).raw_visits)


def registry_first_contact_drift(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return C.registry_first_contact_drift(t.client_registry, clean(t).clients)


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    t = Tables(spark, folder)
    lifetime = receipts.client_lifetime_value(t.sale_docs, t.refund_docs)
    return C.rfm_scores(clean(t).visits, lifetime)


def person_master(spark: SparkSession, folder: str) -> DataFrame:
    """One record per person or household, with contact details, visits and spend."""
    t = Tables(spark, folder)
    clusters = staged(client_identity_clusters(spark, folder), "identity-clusters")
    return persons.person_master(t.raw_visits, clusters, receipts.client_lifetime_value(t.sale_docs, t.refund_docs))
