"""Hand-derived cases on small rows built here (all names, ids and phones are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from venue_analytics import schemas
from venue_analytics.operators import revenue as R
from venue_analytics.operators import visits as V

D = Decimal


def _line(pid, division, total):
    return {"product": {"product_id": pid, "division": division, "agent_name": None, "agent_inn": None},
            "count": D("1.000"), "discount": D("0.00"), "price": D(total), "total": D(total)}


PRODUCTS = {"p1": "Entry", "p2": "Kitchen Tenant One", "p3": "Tenant Two", "p4": "Бар"}


@pytest.fixture(scope="module")
def revenue_case(spark):
    rules = spark.createDataFrame([(1, "Tenant One", "Кафе", 20), (2, "Tenant Two", "Spa", 30)],
                                  schemas.TENANT_RULES)
    sales = [("s1", "2024-01-01T10:00:00", [("p1", "1000.00"), ("p2", "500.00")]),
             ("s2", "2024-01-02T10:00:00", [("p1", "600.00"), ("p4", "100.00")]),
             ("s3", "2024-01-02T11:00:00+03:00", [("p3", "2000.00")]),
             ("s4", "2024-01-08 12:00:00.123456", [("p1", "400.00"), ("p1", "400.00")]),
             ("s5", "2024-01-09T10:00:00", [("p3", "1000.00")]),
             ("s6", "2024-01-15T10:00:00", [("p1", "300.00")])]
    docs = spark.createDataFrame(
        [(sid, "club", None, ts, D("0.00"), sum(D(t) for _, t in ls),
          [_line(p, PRODUCTS[p], t) for p, t in ls], [], dt.date(2024, 1, 1)) for sid, ts, ls in sales],
        schemas.SALE_DOCS)
    refunds = [("r1", "s2", "2024-01-02T18:00:00", "300.00", [("p1", "100.00"), ("p3", "200.00")]),
               ("r2", "s2", "2024-01-02T18:00:00", "50.00", [("p4", "50.00")]),
               ("r3", "s1", "2024-01-03T18:00:00", "70.00", [("p1", "70.00")])]
    rdocs = spark.createDataFrame(
        [(rid, sid, None, "club", ts, D("0.00"), D(total), [_line(p, PRODUCTS[p], t) for p, t in ls],
          dt.date(2024, 1, 3)) for rid, sid, ts, total, ls in refunds], schemas.REFUND_DOCS)
    lines = R.sale_line_categories(docs, rules)
    by_day = R.daily_refunds(R.refund_categories(rdocs, docs, rules))
    return lines, by_day, rules


def test_own_daily_report(revenue_case):
    lines, by_day, _ = revenue_case
    got = {(r["date"].day, r["category"]): (r["sum_pay"], r["total_payment_amount"], r["with_refunds"],
                                            r["sum_pay_month"], r["month_with_refunds"])
           for r in R.own_daily_report(lines, by_day).collect()}
    assert got == {
        (1, "Entry"): (D(1000), D(0), D(1000), D(2300), D(2300)),
        (2, "Entry"): (D(600), D(300), D(300), D(2300), D(2000)),
        (8, "Entry"): (D(400), D(0), D(400), D(2300), D(2300)),
        (15, "Entry"): (D(300), D(0), D(300), D(2300), D(2300)),
    }


def test_tenant_daily_report(revenue_case):
    lines, by_day, rules = revenue_case
    got = {(r["date"].day, r["category"]): (r["sum_pay"], r["total_payment_amount"], r["sub_revenue"],
                                            r["sum_pay_month"], r["sub_revenue_month"])
           for r in R.tenant_daily_report(lines, by_day, rules).collect()}
    assert got == {
        (1, "Кафе"): (D(500), D(0), 100.0, D(600), 120.0),
        (2, "Кафе"): (D(100), D(0), 20.0, D(600), 120.0),
        (2, "Spa"): (D(1700), D(300), 510.0, D(2700), 810.0),
        (9, "Spa"): (D(1000), D(0), 300.0, D(3000), 900.0),
    }


def test_conflicting_shares_are_rejected(spark):
    rules = spark.createDataFrame([(1, "A", "Spa", 20), (2, "B", "Spa", 30)], schemas.TENANT_RULES)
    with pytest.raises(ValueError):
        R.validate_rules(rules)


def _visit(vid, club, arrival, departure, minutes, surname="Иванов", name="Иван", patronymic="Иванович",
           phone=None, client=None):
    return (vid, club, client or "c-" + vid, surname, name, patronymic, "01.01.1990", None, "М",
            phone or "7900000" + vid[1:].zfill(4), arrival[:10], arrival, departure, minutes,
            "Полный день", "t1", dt.date(2024, 1, 1))


@pytest.fixture(scope="module")
def cleaning_case(spark):
    clubs = spark.createDataFrame([("A", "Club A", dt.date(2020, 1, 1), "R", "09:00", "22:00"),
                                   ("B", "Club B ", dt.date(2020, 1, 1), None, "09:00", "00:00")],
                                  schemas.CLUBS)
    rows = [
        _visit("v1", "A", "01.01.2024 10:00:00", "01.01.2024 12:30:59", 150),
        _visit("v2", "A", "01.01.2024 20:00:00", None, 0),
        _visit("v3", "B", "31.12.2023 23:15:00", "02.01.2024 09:00:00", 2025),
        _visit("v4", "A", "02.01.2024 22:30:30", None, -5),
        _visit("v5", "B", "03.01.2024 06:00:00", "03.01.2024 22:40:00", 1000),
        _visit("v6", "A", "03.01.2024 10:00:00", "n/a", 60),
        # A made-up test account sharing a phone with a real client of the same club.
        _visit("v7", "A", "04.01.2024 10:00:00", "04.01.2024 11:00:00", 60, surname="ТЕСТОВ", phone="p9"),
        _visit("v8", "A", "04.01.2024 10:00:00", "04.01.2024 11:00:00", 60, phone="p9"),
        _visit("v9", "B", "04.01.2024 10:00:00", "04.01.2024 11:00:00", 60, phone="p9"),
        _visit("v10", "A", "05.01.2024 10:00:00", "05.01.2024 11:00:00", 60, name=None),
        _visit("v11", "A", "05.01.2024 10:00:00", "05.01.2024 11:00:00", 60, patronymic=None),
        _visit("v12", "B", "09.01.2024 23:00:00", "10.01.2024 02:00:00", 180),
    ]
    raw = spark.createDataFrame(rows, schemas.RAW_VISITS)
    return V.clean_history(raw, clubs, None, dt.datetime(2024, 1, 10))


def test_clean_visits(cleaning_case):
    got = {r["id_client"]: (r["duration"], r["dt_exit"]) for r in cleaning_case.visits.collect()}
    assert {k: v[0] for k, v in got.items()} == {
        "c-v1": 150, "c-v2": 120, "c-v3": 45, "c-v4": -30, "c-v5": 1000, "c-v9": 60, "c-v11": 60, "c-v12": 180}
    assert got["c-v3"][1] == dt.datetime(2024, 1, 1, 0, 0)
    assert got["c-v2"][1] == dt.datetime(2024, 1, 1, 22, 0)


def test_rejects_and_clients(cleaning_case):
    assert [(r["visit_id"], r["reason"]) for r in cleaning_case.rejected.collect()] == [("v6", "departure")]
    ids = sorted(r["client_id"] for r in cleaning_case.clients.collect())
    assert ids == ["c-v1", "c-v12", "c-v2", "c-v3", "c-v4", "c-v5", "c-v9"]
    assert sorted(r["id"] for r in cleaning_case.clubs.collect()) == ["A", "B"]


def test_open_day_cut_drops_late_exit(cleaning_case):
    closed = V.cut_open_day(cleaning_case.visits, dt.datetime(2024, 1, 10))
    assert "c-v12" not in {r["id_client"] for r in closed.collect()}
