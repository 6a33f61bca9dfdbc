"""A monthly revenue mart kept current while fact lines stream in.

Distinct counts (orders, customers) cannot be merged from per-batch counts,
so every micro-batch stores its *mergeable* contributions under the
checkpoint folder as a slice keyed by batch id (a replayed batch overwrites
its own slice, never adds a second copy):

* per-month additive sums (gross, returns, net, units);
* distinct (month, invoice) pairs of sale lines;
* distinct (month, customer) pairs of sale lines.

The months touched by the batch are then recomputed from that state and
written into the output table partitioned by month with dynamic partition
overwrite, so the table always holds one current row per month, and a late
line for an old month simply refreshes that month.  Slices are grouped into
epochs; at each epoch start the previous epoch is folded into one base
snapshot, so reads list a bounded number of folders however long the stream
runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions.numeric import money, money_ratio
from ..operators.marts import returned, sale
from ..schemas import FACT_SALES
from ..sources.files import parquet_exists

MART_COLUMNS = (
    "ym", "gross_revenue", "returns_amount", "net_revenue", "orders", "customers", "units", "avg_order_value",
)


KINDS = ("sums", "orders", "customers")


def _slices_path(state_dir: str, kind: str, epoch: int) -> str:
    return f"{state_dir.rstrip('/')}/{kind}/epoch={epoch}"


def _base_path(state_dir: str, kind: str, epoch: int) -> str:
    return f"{state_dir.rstrip('/')}/{kind}_base/epoch={epoch}"


def _combine(kind: str, df: DataFrame) -> DataFrame:
    """Merge state rows: sums add up per month, key sets are unions."""
    if kind == "sums":
        return df.groupBy("ym").agg(*[F.sum(c).alias(c) for c in ("gross", "returns", "net", "units")])
    return df.distinct()


def _columns(kind: str) -> list[str]:
    return {"sums": ["ym", "gross", "returns", "net", "units"], "orders": ["ym", "invoice_no"],
            "customers": ["ym", "customer_key"]}[kind]


def _read_state(spark: SparkSession, state_dir: str, kind: str, epoch: int,
                months: list[str] | None = None) -> DataFrame | None:
    """State of one kind: the base snapshot of the epoch plus its slices."""
    parts = []
    for path in (_base_path(state_dir, kind, epoch), _slices_path(state_dir, kind, epoch)):
        if parquet_exists(spark, path):
            df = spark.read.parquet(path).select(*_columns(kind))
            parts.append(df if months is None else df.filter(F.col("ym").isin(*months)))
    return reduce(DataFrame.unionByName, parts) if parts else None


def _compact(spark: SparkSession, state_dir: str, epoch: int) -> None:
    """Fold the previous epoch (its base and slices) into the base of
    ``epoch``.  Past epochs never change, so a replay writes the same base;
    readers then list one base folder and the current epoch's slices only."""
    for kind in KINDS:
        prev = _read_state(spark, state_dir, kind, epoch - 1)
        if prev is not None:
            _combine(kind, prev).write.mode("overwrite").partitionBy("ym").parquet(_base_path(state_dir, kind, epoch))


def _write_batch_state(lines: DataFrame, state_dir: str, batch_id: int, epoch: int) -> None:
    sums = lines.groupBy("ym").agg(
        F.sum(F.when(sale(), F.col("gross_amount"))).alias("gross"),
        F.sum(F.when(returned(), -F.col("gross_amount"))).alias("returns"),
        F.sum("gross_amount").alias("net"),
        F.sum(F.when(sale(), F.col("quantity"))).cast("long").alias("units"),
    )
    sales = lines.filter(sale())
    state = {
        "sums": sums,
        "orders": sales.select("ym", "invoice_no").distinct(),
        "customers": sales.select("ym", "customer_key").distinct(),
    }
    for kind, df in state.items():
        path = f"{_slices_path(state_dir, kind, epoch)}/batch_id={batch_id}"
        df.write.mode("overwrite").partitionBy("ym").parquet(path)


def recompute_months(spark: SparkSession, state_dir: str, epoch: int, months: list[str] | None = None) -> DataFrame:
    """The mart rows of ``months`` (all months when None) from the stored
    state of ``epoch``; the month filter prunes state partitions."""
    sums, orders, custs = (_read_state(spark, state_dir, k, epoch, months) for k in KINDS)
    totals = sums.groupBy("ym").agg(
        money(F.coalesce(F.sum("gross"), F.lit(0))).alias("gross_revenue"),
        money(F.coalesce(F.sum("returns"), F.lit(0))).alias("returns_amount"),
        money(F.sum("net")).alias("net_revenue"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
    )
    out = totals
    if orders is not None:
        n_orders = orders.groupBy("ym").agg(F.count_distinct("invoice_no").cast("long").alias("orders"))
        out = out.join(n_orders, "ym", "left")
    else:
        out = out.withColumn("orders", F.lit(None).cast("long"))
    if custs is not None:
        n_custs = custs.groupBy("ym").agg(F.count_distinct("customer_key").cast("long").alias("customers"))
        out = out.join(n_custs, "ym", "left")
    else:
        out = out.withColumn("customers", F.lit(None).cast("long"))
    out = out.withColumn("orders", F.coalesce("orders", F.lit(0)).cast("long")).withColumn(
        "customers", F.coalesce("customers", F.lit(0)).cast("long")
    )
    return out.withColumn("avg_order_value", money_ratio(F.col("gross_revenue"), F.col("orders"))).select(*MART_COLUMNS)


def start_revenue_monthly(spark: SparkSession, source_dir: str, dim_date: DataFrame, table_dir: str,
                          checkpoint_dir: str, files_per_batch: int = 1,
                          available_now: bool = True, schema: StructType = FACT_SALES,
                          batches_per_epoch: int = 32) -> StreamingQuery:
    """Start the query: fact files in ``source_dir`` update ``table_dir``
    (partitioned by ym).  The static calendar is broadcast into each batch;
    every ``batches_per_epoch`` batches the state is compacted."""
    calendar = F.broadcast(dim_date.select("date_key", "ym"))
    state_dir = f"{checkpoint_dir.rstrip('/')}/mart_state"
    fact = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The month set of one batch is bounded by the calendar, so it is
        # collected to drive partition pruning of the state.
        epoch = batch_id // batches_per_epoch
        if epoch > 0 and batch_id % batches_per_epoch == 0:
            _compact(spark, state_dir, epoch)
        lines = batch.join(calendar, "date_key", "inner")
        _write_batch_state(lines, state_dir, batch_id, epoch)
        touched = [r["ym"] for r in lines.select("ym").distinct().collect()]
        if not touched:
            return
        rows = recompute_months(spark, state_dir, epoch, touched)
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ym")
            .parquet(table_dir)
        )

    writer = fact.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_mart(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(*MART_COLUMNS)
