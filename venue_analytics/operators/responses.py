"""Reading recorded feed responses: JSON bodies into records, the rest set aside.

A response counts only as a whole.  A body that was cut off, or that holds
anything but one JSON object with the expected list, gives no record at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venue_analytics import schemas
from venue_analytics.functions.time import event_ts
from venue_analytics.sources.feeds import OK

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
VISIT_RECORD = T.StructType([f for f in schemas.RAW_VISITS if f.name != "slice_day"])
DOCUMENT = T.StructType([T.StructField("refund_id", T.StringType())]
                        + [f for f in schemas.SALE_DOCS if f.name != "slice_day"])


def check_responses(responses: DataFrame, list_name: str) -> DataFrame:
    """Add ``reason`` (null for a readable response, else ``status`` or ``unreadable``) and the length of its list, ``listed``.

    The body is read inside an outer object with a closing field, which is
    lost when the body ends early, late, or is followed by other text.
    """
    outer = T.StructType([
        T.StructField("body", T.StructType([T.StructField(list_name, T.ArrayType(T.StringType()))])),
        T.StructField("end", T.IntegerType()), T.StructField("broken", T.StringType())])
    read = F.from_json(F.concat(F.lit('{"body":'), F.col("body"), F.lit(',"end":1}')), outer,
                       STRICT_JSON | {"columnNameOfCorruptRecord": "broken"})
    whole = read["broken"].isNull() & read["end"].isNotNull() & read["body"][list_name].isNotNull()
    return responses.withColumn("reason", F.when(F.coalesce(F.col("status") != OK, F.lit(True)), F.lit("status"))
                                .when(~F.coalesce(whole, F.lit(False)), F.lit("unreadable"))).withColumn(
        "listed", F.when(F.col("reason").isNull(), F.size(read["body"][list_name])).otherwise(0).cast("long"))


def slice_accounts(slices: DataFrame, checked: DataFrame) -> DataFrame:
    """What came of every slice (club_id, feed, day): its requests by outcome, its records, and loaded, empty or failed."""
    key = ["club_id", "feed", "day"]
    some = lambda kind: F.count_if(F.col("reason").eqNullSafe(F.lit(kind)))
    counts = checked.groupBy(*key).agg(
        F.count(F.lit(1)).alias("requests"), some("status").alias("failed"), some("unreadable").alias("unreadable"),
        some(None).alias("good"), F.sum("listed").alias("records"))
    return (slices.select(*key).join(counts, key, "left").fillna(0).withColumn(
        "outcome", F.when(F.col("records") > 0, F.lit("loaded")).when(F.col("good") > 0, F.lit("empty")).otherwise(F.lit("failed"))))


def response_records(checked: DataFrame, list_name: str, record: T.StructType) -> DataFrame:
    """One row (club_id, feed, day, record) per object listed in a readable response."""
    body = T.StructType([T.StructField(list_name, T.ArrayType(record))])
    return (checked.where(F.col("reason").isNull())
            .select("club_id", "feed", "day",
                    F.explode(F.from_json("body", body, STRICT_JSON)[list_name]).alias("record"))
            .where(F.col("record").isNotNull()))


def rejected_responses(checked: DataFrame) -> DataFrame:
    """Failed and unreadable responses, to be fetched again."""
    return checked.where(F.col("reason").isNotNull()).select("response_id", "club_id", "feed", "day", "status", "reason")


def visit_records(records: DataFrame) -> DataFrame:
    """Records of the visit feed as raw visit rows."""
    return records.select("record.*", F.col("day").alias("slice_day"))


def documents(records: DataFrame) -> DataFrame:
    """Sale and refund documents; a sale's club is the one that was asked."""
    sale = F.col("feed") == "sales"
    return records.select(
        "feed", F.when(~sale, F.col("record.refund_id")).alias("refund_id"), "record.sale_id",
        F.when(sale, F.col("club_id")).otherwise(F.col("record.club_id")).alias("club_id"),
        *[f"record.{c}" for c in ["client_id", "datetime", "total_discount", "total_amount", "products", "payments"]],
        F.col("day").alias("slice_day"))


def document_lines(docs: DataFrame) -> DataFrame:
    """One row per line of each document, with the document's totals."""
    lines = docs.withColumn("line", F.explode("products"))
    return lines.select(
        "feed", "refund_id", "sale_id", "club_id", "client_id", event_ts("datetime").alias("dt"),
        "total_discount", "total_amount", "line.product.*", "line.count", "line.discount", "line.price",
        "line.total", "slice_day")
