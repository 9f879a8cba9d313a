"""Global 1-based ranks over a whole DataFrame.

A window without a partition key moves every row to one task, so it is used
only after counting the rows against a bound. Beyond the bound the rows are
range-partitioned and sorted across the cluster, the sorted data is
checkpointed (so its partitions are fixed), and each row's rank is its
partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows up to which one task ranks the whole input.
SINGLE_TASK_ROWS = 100_000
_ROW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                single_task_rows: int = SINGLE_TASK_ROWS) -> DataFrame:
    """Add ``name``: the row's 1-based position in ``order``.

    ``order`` must be a total order (break every tie with a unique key), so
    the ranks are deterministic.
    """
    if df.limit(single_task_rows + 1).count() <= single_task_rows:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
    from pricelens.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    n_parts = max(df.rdd.getNumPartitions(), 1)
    ordered = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
               .checkpoint(eager=True))
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"),
                            (F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))).alias("_pos"))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    ranked = tagged.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("int")).drop("_pid", "_pos", "_offset")
