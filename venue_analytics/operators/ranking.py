"""Global ranking without a single-task window.

``row_number().over(Window.orderBy(...))`` moves every row to one task.  Here
rows are range-partitioned and sorted in parallel, each partition numbers its
rows, and partition offsets (one small row per partition) turn local numbers
into global ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from venue_analytics.session import staged


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in a total ``order``.

    The numbered rows are checkpointed so the partition assignment and local
    numbers are fixed before offsets are taken (``spark.checkpoint.dir`` must
    be set).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint())
    stats = (numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_base"))
             .orderBy("_pid").collect())
    offsets, running = [], 0
    for r in stats:
        offsets.append((r["_pid"], running, r["_base"]))
        running += r["_cnt"]
    off = spark.createDataFrame(offsets, "_pid int, _offset long, _base long")
    return (numbered.join(F.broadcast(off), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_mid") - F.col("_base") + 1)
            .drop("_pid", "_mid", "_offset", "_base"))


def numbered_within(df: DataFrame, group: list[Column], order: list[Column], name: str) -> DataFrame:
    """Add each row's 0-based position within its group, however large the group.

    Rows are range-partitioned on (group, order), so a group holding most of
    the table spreads over many tasks; one small row per group and partition
    carries the offsets.  Null group values form a group.  The numbered rows
    are staged in the shared checkpoint folder.
    """
    keys = [f"_group{i}" for i in range(len(group))]
    sort = [F.col(k) for k in keys] + order
    numbered = staged(df.withColumns(dict(zip(keys, group)))
                      .repartitionByRange(*sort).sortWithinPartitions(*sort)
                      .withColumn("_part", F.spark_partition_id())
                      .withColumn("_at", F.monotonically_increasing_id()), "numbered")
    runs = numbered.groupBy(*keys, "_part").agg(F.min("_at").alias("_base"), F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_part")) - F.col("_rows")
    runs = runs.select(*[F.col(k).alias(f"{k}r") for k in keys], F.col("_part").alias("_partr"),
                       (before - F.col("_base")).alias("_shift"))
    same = F.col("_part") == F.col("_partr")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"{k}r"))
    return numbered.join(runs, same).withColumn(name, F.col("_at") + F.col("_shift")).select(*df.columns, name)
