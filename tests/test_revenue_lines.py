"""Sale lines and their categories when few products have very many lines."""

from __future__ import annotations

import datetime as dt

from venue_analytics.operators import revenue

LINES = "sale_id string, dt timestamp_ntz, club_id string, product_id string, count int, discount int, price int, total_piece int"
NOON = dt.datetime(2025, 5, 1, 12)


def _tables(spark):
    line = lambda sale, product, time=NOON: (sale, time, "club", product, 1, 0, 5, 5)
    lines = spark.createDataFrame(
        [line("s1", "p1"), line("s1", "p1"), line("s2", "p1"), line("s0", "p2", dt.datetime(2025, 5, 2)), line("s3", "none")], LINES)
    products = spark.createDataFrame([("p1", "Бар"), ("p1", "Бар у воды"), ("p2", "Бар")], "product_id string, division string")
    rules = spark.createDataFrame([(1, "Бар", "A", 10), (2, "^Бар$", "B", 10)],
                                  "rule_order long, pattern string, category string, revenue_share int")
    return lines, products, rules


def test_lines_become_distinct_sale_by_sale(spark):
    lines, products, rules = _tables(spark)
    out = revenue.classify_sale_lines(lines, products, rules)
    rows = sorted((r["sale_id"], r["division"], r["category"], r["revenue_share"], r["is_tenant"]) for r in out.collect())
    assert rows == [("s0", "Бар", "Кафе", 10, True),
                    ("s1", "Бар", "Кафе", 10, True), ("s1", "Бар у воды", "A", 10, True),
                    ("s2", "Бар", "Кафе", 10, True), ("s2", "Бар у воды", "A", 10, True)]
    # a sale's lines lie together before they are compared, so no task collects all lines that it reads
    assert "hashpartitioning(sale_id" in out._jdf.queryExecution().executedPlan().toString()
    assert revenue.classify_sale_lines(lines, products, rules, dedupe_lines=False).count() == 3 * 3 + 2


def test_first_division_of_a_rule_needs_no_sorted_lines(spark):
    lines, products, rules = _tables(spark)
    out = revenue.tenant_division(lines, products, rules)
    assert sorted((r["rule_order"], r["division"]) for r in out.collect()) == [(1, "Бар"), (2, "Бар")]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "min(dt" in plan and "LeftSemi" in plan
