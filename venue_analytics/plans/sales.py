"""Sales jobs: flattening, revenue classification, daily and monthly reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venue_analytics.operators import flatten, receipts, revenue, settlement
from venue_analytics.session import run_folder
from venue_analytics.sources import store
from venue_analytics.sources.tables import Tables


def _lines(t: Tables) -> DataFrame:
    return revenue.sale_line_categories(t.sale_docs, t.tenant_rules)


def _refund_lines(t: Tables) -> DataFrame:
    return revenue.refund_categories(t.refund_docs, t.sale_docs, t.tenant_rules)


def _daily_refunds(t: Tables) -> DataFrame:
    return revenue.daily_refunds(_refund_lines(t))


def flatten_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.flatten_sale_lines(Tables(spark, folder).sale_docs)


def flatten_payments(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.flatten_payments(Tables(spark, folder).sale_docs)


def extract_products(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.extract_products(Tables(spark, folder).sale_docs)


def flatten_refunds(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.flatten_refunds(Tables(spark, folder).refund_docs)


def sale_line_categories(spark: SparkSession, folder: str) -> DataFrame:
    return _lines(Tables(spark, folder))


def refund_categories(spark: SparkSession, folder: str) -> DataFrame:
    return _refund_lines(Tables(spark, folder))


def daily_refunds(spark: SparkSession, folder: str) -> DataFrame:
    return _daily_refunds(Tables(spark, folder))


def own_daily_report(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Replace the own daily report stored in ``root`` (a new folder by default) and return it."""
    t = Tables(spark, folder)
    report = revenue.own_daily_report(_lines(t), _daily_refunds(t))
    return store.published(report, root or run_folder(spark, "reports"), "own_daily", ["club_id", "date", "category"])


def tenant_daily_report(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Replace the tenant daily report stored in ``root`` (a new folder by default) and return it."""
    t = Tables(spark, folder)
    rules = revenue.validate_rules(t.tenant_rules)
    report = revenue.tenant_daily_report(_lines(t), _daily_refunds(t), rules)
    return store.published(report, root or run_folder(spark, "reports"), "tenant_daily", ["club_id", "date", "category"])


def own_monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return revenue.own_monthly_report(_lines(t), _daily_refunds(t))


def tenant_settlement_monthly(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    rules = revenue.validate_rules(t.tenant_rules)
    return revenue.tenant_settlement_monthly(_lines(t), _daily_refunds(t), rules)


def settlement_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """What late sales and refunds changed in months already settled with the tenants."""
    t = Tables(spark, folder)
    settled = settlement.settled_in_time(t.sale_docs, t.refund_docs, revenue.validate_rules(t.tenant_rules))
    return settlement.settlement_corrections(settled, tenant_settlement_monthly(spark, folder))


def unmatched_refunds(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    rules = revenue.validate_rules(t.tenant_rules)
    lines, refunds = _lines(t), _daily_refunds(t)
    return revenue.unmatched_refunds(refunds, revenue.own_daily_report(lines, refunds),
                                     revenue.tenant_daily_report(lines, refunds, rules))


def refund_rate_monthly(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return revenue.refund_rate_monthly(_lines(t), _refund_lines(t))


def tenant_division(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return revenue.tenant_division(flatten.flatten_sale_lines(t.sale_docs),
                                   revenue.report_products(t.sale_docs), t.tenant_rules)


def agent_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return revenue.agent_line_counts(flatten.flatten_sale_lines(t.sale_docs),
                                     flatten.extract_products(t.sale_docs))


def bill_line_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.bill_line_mismatch(Tables(spark, folder).sale_docs)


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.payment_reconciliation(Tables(spark, folder).sale_docs)


def product_division_variants(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.product_division_variants(flatten.extract_products(Tables(spark, folder).sale_docs))


def payment_mix_daily(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.payment_mix_daily(Tables(spark, folder).sale_docs)


def basket_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.basket_pair_counts(Tables(spark, folder).sale_docs)


def top_products_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.top_products_monthly(Tables(spark, folder).sale_docs)


def sales_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.sales_by_hour(Tables(spark, folder).sale_docs)


def client_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return receipts.client_lifetime_value(t.sale_docs, t.refund_docs)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.top_products_by_lines(flatten.flatten_sale_lines(Tables(spark, folder).sale_docs))
