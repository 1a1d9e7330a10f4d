"""Leave out most rows that a join would drop before they are shuffled.

A bitmap marks the hashes of the ids that a join looks for.  It has a fixed
size whatever the number of ids, so it can be sent to every task; rows whose
bit is not set can't be among the ids.  Other rows only may be, so the join
itself still decides.  With many more ids than bits nearly every bit is set,
and the join is what it would be without the bitmap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a whole map: 8 MB, in 2,048 pieces.
BITS = 2**26


def _spot(name: str) -> Column:
    return F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(BITS))


def presence(ids: DataFrame, name: str = "doc_id") -> DataFrame:
    """The bitmap (_piece, _bits) of a table's ids, as ``split_rows`` takes it."""
    spot = _spot(name)
    return (ids.select(F.bitmap_bucket_number(spot).alias("_piece"), F.bitmap_bit_position(spot).alias("_bit"))
            .groupBy("_piece").agg(F.bitmap_construct_agg("_bit").alias("_bits")))


def split_rows(rows: DataFrame, marked: DataFrame, name: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """(rows whose id may be marked, rows whose id is not); a row with a null id may be in either."""
    spot = _spot(name)
    at = F.bitmap_bit_position(spot)
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = (F.bitmap_bucket_number(spot) == F.col("_piece")) & (byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) != 0)
    bitmap = F.broadcast(marked)  # never more than BITS / 8 bytes
    return rows.join(bitmap, found, "left_semi"), rows.join(bitmap, found, "left_anti")
