"""Incremental ingest of raw invoice lines as files arrive.

Each micro-batch is cleaned with the canonical rules; duplicates are dropped
across batches by a streaming ``dropDuplicates`` on a SHA-256 digest of the
eleven deduplication values, so the state store holds 32-byte keys rather
than whole lines.  Progress and duplicate state live in the checkpoint
folder; the Parquet file sink commits each batch exactly once, so a stopped
and restarted query neither loses nor doubles rows.  For very large state,
run with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.clean import coerce_types, filter_valid, flag_returns, line_digest, normalize_country, normalize_text
from ..schemas import CLEAN_LINES, RAW_LINES


def clean_stream(raw: DataFrame) -> DataFrame:
    """Streaming version of the canonical cleaning (same rules, same output)."""
    df = flag_returns(coerce_types(normalize_country(normalize_text(raw))))
    # Copies are all valid or all not, so the state only needs the lines that are kept.
    df = filter_valid(df.withColumn("_line_digest", line_digest())).dropDuplicates(["_line_digest"])
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in CLEAN_LINES.fields])


def start_clean_lines(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                      files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the ingest query: Parquet raw-line files in ``source_dir`` are
    cleaned and appended to the Parquet table ``table_dir``."""
    raw = (
        spark.readStream.schema(RAW_LINES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    writer = (
        clean_stream(raw).writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
