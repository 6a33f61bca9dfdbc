"""Global order over large tables without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  ``with_global_rank`` instead range-partitions on the full, unique sort
key, numbers rows inside each partition, freezes that numbering with a
reliable checkpoint (range bounds are sampled, so recomputation could move
rows between partitions) and adds per-partition offsets.  The offsets table
has one row per partition, so broadcasting it is bounded by the partition
count, never by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

_PID = "_part_id"
_POS = "_part_pos"


def _ranged(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    checkpoint_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(
            _POS,
            F.monotonically_increasing_id()
            - F.shiftleft(F.spark_partition_id().cast("long"), 33),
        )
    )
    return ranged.checkpoint(eager=True)


def with_global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
                     sums: dict[str, Column] | None = None) -> DataFrame:
    """Add ``name`` = 1 ... n in the total order ``order`` (which must be unique).

    ``sums`` maps output names to numeric columns; each gets an inclusive
    running sum in the same order (``{"cum_rev": F.col("revenue")}``).
    """
    sums = sums or {}
    ranged = _ranged(df.select("*", *[c.alias(f"_sum_src_{k}") for k, c in sums.items()]), order)
    part = ranged.groupBy(_PID).agg(
        F.count(F.lit(1)).alias("_part_n"),
        *[F.sum(f"_sum_src_{k}").alias(f"_part_sum_{k}") for k in sums],
    )
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = part.select(
        _PID,
        F.coalesce(F.sum("_part_n").over(before), F.lit(0)).alias("_offset_n"),
        *[F.sum(f"_part_sum_{k}").over(before).alias(f"_offset_{k}") for k in sums],
    )
    out = ranged.join(F.broadcast(offsets), _PID).withColumn(
        name, (F.col("_offset_n") + F.col(_POS) + 1).cast("long")
    )
    if sums:
        within = Window.partitionBy(_PID).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
        for k in sums:
            src = F.col(f"_sum_src_{k}")
            out = out.withColumn(
                k, F.sum(src).over(within) + F.coalesce(F.col(f"_offset_{k}"), F.lit(0))
            )
    drop = [_PID, _POS, "_offset_n"] + [f"_sum_src_{k}" for k in sums] + [f"_offset_{k}" for k in sums]
    return out.drop(*drop)


def surrogate_keys(df: DataFrame, order: Sequence[Column], name: str,
                   offset: int | Column = 0) -> DataFrame:
    """Dense keys offset+1 ... offset+n in natural-key order, as int."""
    ranked = with_global_rank(df, order, name="_surrogate_rank")
    off = offset if isinstance(offset, Column) else F.lit(offset)
    return ranked.withColumn(name, (F.col("_surrogate_rank") + off).cast("int")).drop("_surrogate_rank")
