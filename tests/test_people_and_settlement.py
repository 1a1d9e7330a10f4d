"""Person records and settlement corrections against plain versions."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from venue_analytics.operators import revenue, settlement
from venue_analytics.plans import clients, sales
from venue_analytics.sources.tables import Tables


def _arrival(text):
    try:
        day, time = text.split(" ")
        d, m, y = day.split(".")
        h, mi, s = time.split(":")
        return dt.datetime(int(y), int(m), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_person_master_equals_a_loop(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    cluster = {r.client_id: r.cluster_id for r in clients.client_identity_clusters(spark, path).collect()}
    spend = {r.client_id: r.net for r in sales.client_lifetime_value(spark, path).collect()}
    rows = defaultdict(list)
    for r in Tables(spark, path).raw_visits.collect():
        rows[cluster[r.client_id]].append(r)
    key = lambda *v: tuple((x is not None, x if x is not None else 0) for x in v)

    def newest(found, *columns):
        best = max(found, key=lambda r: key(_arrival(r.date_of_arrival), r.visit_id, *[r[c] for c in columns]), default=None)
        return tuple(best[c] if best else None for c in columns)

    expected = set()
    for person, found in rows.items():
        times = [t for t in (_arrival(r.date_of_arrival) for r in found) if t]
        ids = {r.client_id for r in found}
        expected.add((person, len(ids),
                      *newest([r for r in found if r.surname is not None and r.name is not None], "surname", "name", "patronymic", "birthday"),
                      *newest([r for r in found if r.email and r.email.strip()], "email"),
                      *newest([r for r in found if r.phone and r.phone.strip()], "phone"),
                      len({r.club_id for r in found} - {None}), len({r.visit_id for r in found} - {None}),
                      min(times).date() if times else None, max(times).date() if times else None,
                      sum(spend.get(i) or 0 for i in ids)))
    got = clients.person_master(spark, path).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_settled_months_equal_settling_them_one_by_one(spark, data_root):
    """Each month is settled again from only the documents that had arrived by its end."""
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    got = settlement.settled_in_time(t.sale_docs, t.refund_docs, t.tenant_rules).collect()
    for month in (dt.date(2024, 1, 1), dt.date(2024, 9, 1), dt.date(2025, 12, 1)):
        end = F.last_day(F.lit(month))
        s, r = (d.where(F.col("slice_day") <= end) for d in (t.sale_docs, t.refund_docs))
        lines = revenue.sale_line_categories(s, t.tenant_rules)
        refunds = revenue.daily_refunds(revenue.refund_categories(r, s, t.tenant_rules))
        plain = revenue.tenant_settlement_monthly(lines, refunds, t.tenant_rules).where(F.col("month") == F.lit(month)).collect()
        assert sorted(x for x in got if x.month == month) == sorted(plain) and plain


def test_corrections_cover_both_sides(spark):
    schema = "club_id string, month date, category string, net decimal(18,2), tenant_due double"
    month = dt.date(2025, 1, 1)
    rows = lambda *r: spark.createDataFrame([("c", month, k, n, d) for k, n, d in r], schema)

    settled = rows(("same", D(5), 4.0), ("more", D(5), 4.0), ("gone", D(5), 4.0))
    final = rows(("same", D(5), 4.0), ("more", D(10), 8.0), ("new", D(-5), -4.0))
    got = {r.category: (r.settled_net, r.final_net, r.correction) for r in settlement.settlement_corrections(settled, final).collect()}
    assert got == {"more": (5, 10, 4.0), "gone": (5, 0, -4.0), "new": (0, -5, -4.0)}
