"""Declared schemas of the input tables and of the stored tables.

Inputs are always read with these schemas, never inferred: phones and tax
numbers stay text, money stays decimal.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
QTY = T.DecimalType(18, 3)
S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRODUCT = _struct(("product_id", S), ("division", S), ("agent_name", S), ("agent_inn", S))
LINE = _struct(("product", PRODUCT), ("count", QTY), ("discount", MONEY),
               ("price", MONEY), ("total", MONEY))
PAYMENT = _struct(("payment_id", S), ("datetime", S), ("payment_amount", MONEY), ("type", S))

CLUBS = _struct(("club_id", S), ("club_name", S), ("dt_open", T.DateType()), ("region", S),
                ("time_open", S), ("time_close", S))
TENANT_RULES = _struct(("rule_order", T.LongType()), ("pattern", S), ("category", S),
                       ("revenue_share", T.IntegerType()))
API_CALLS = _struct(("call_id", T.LongType()), ("club_id", S), ("feed", S), ("day", T.DateType()),
                    ("status", T.IntegerType()), ("message", S),
                    ("fetched_at", T.TimestampNTZType()))
RAW_VISITS = _struct(("visit_id", S), ("club_id", S), ("client_id", S), ("surname", S),
                     ("name", S), ("patronymic", S), ("birthday", S), ("email", S), ("sex", S),
                     ("phone", S), ("visit_date", S), ("date_of_arrival", S),
                     ("date_of_departure", S), ("duration_min", T.LongType()),
                     ("nomenklature_name", S), ("nomenklature_id", S),
                     ("slice_day", T.DateType()))
VISIT_OVERRIDES = _struct(("seq", T.LongType()), ("club_id", S), ("visit_id", S),
                          ("date_of_arrival", S))
CLIENT_REGISTRY = _struct(("client_id", S), ("surname", S), ("name", S), ("middle_name", S),
                          ("dt_birth", S), ("email", S), ("sex", S), ("phone", S),
                          ("first_contact", T.DateType()))
SALE_DOCS = _struct(("sale_id", S), ("club_id", S), ("client_id", S), ("datetime", S),
                    ("total_discount", MONEY), ("total_amount", MONEY),
                    ("products", T.ArrayType(LINE)), ("payments", T.ArrayType(PAYMENT)),
                    ("slice_day", T.DateType()))
REFUND_DOCS = _struct(("refund_id", S), ("sale_id", S), ("client_id", S), ("club_id", S),
                      ("datetime", S), ("total_discount", MONEY), ("total_amount", MONEY),
                      ("products", T.ArrayType(LINE)), ("slice_day", T.DateType()))

FEED_RESPONSES = _struct(("response_id", T.LongType()), ("club_id", S), ("feed", S), ("day", T.DateType()),
                         ("status", T.IntegerType()), ("body", S))

INPUTS: dict[str, T.StructType] = {
    "clubs": CLUBS,
    "tenant_rules": TENANT_RULES,
    "api_calls": API_CALLS,
    "raw_visits": RAW_VISITS,
    "visit_overrides": VISIT_OVERRIDES,
    "client_registry": CLIENT_REGISTRY,
    "sale_docs": SALE_DOCS,
    "refund_docs": REFUND_DOCS,
    "feed_responses": FEED_RESPONSES,
}

# Stored tables written by the loads.
VISITS = _struct(("id_club", S), ("id_client", S), ("dt_exit", T.TimestampNTZType()),
                 ("dt_entry", T.TimestampNTZType()), ("duration", T.LongType()),
                 ("nomenklature_name", S), ("nomenklature_id", S))
CLIENTS = CLIENT_REGISTRY
BILLS = _struct(("sale_id", S), ("client_id", S), ("dt", T.TimestampNTZType()),
                ("total_discount", MONEY), ("total_payment_amount", MONEY), ("club_id", S))
SALES = _struct(("sale_id", S), ("dt", T.TimestampNTZType()), ("club_id", S), ("product_id", S),
                ("count", QTY), ("discount", MONEY), ("price", MONEY), ("total_piece", MONEY))
PAYMENTS = _struct(("sale_id", S), ("club_id", S), ("payment_id", S),
                   ("dt_payment", T.TimestampNTZType()), ("payment_amount", MONEY),
                   ("type_payment", S))
PRODUCTS = PRODUCT
REFUNDS = _struct(("refund_id", S), ("sale_id", S), ("client_id", S),
                  ("dt_refund", T.TimestampNTZType()), ("total_discount", MONEY),
                  ("total_payment_amount", MONEY), ("club_id", S), ("product_id", S),
                  ("count", QTY), ("discount", MONEY), ("price", MONEY), ("total_piece", MONEY))


def with_slice(schema: T.StructType) -> T.StructType:
    """A stored fact table's schema plus its ``slice_day`` partition column."""
    return T.StructType(list(schema.fields) + [T.StructField("slice_day", T.DateType(), True)])
