"""Streaming jobs: files arrive in rounds and the query is restarted between
rounds; the final tables equal the batch results (rows are made up)."""

import os
import shutil

import pytest
from tillstar.streaming.clean_lines import start_clean_lines

from .helpers import line, raw_lines


def _rounds(files, source, run):
    os.makedirs(source, exist_ok=True)
    for group in files:
        for f in group:
            shutil.copy(f, os.path.join(source, os.path.basename(f)))
        run().awaitTermination()


def _parts(df, folder, n):
    df.repartition(n).write.mode("overwrite").parquet(folder)
    return sorted(os.path.join(folder, p) for p in os.listdir(folder) if p.endswith(".parquet"))


def test_clean_stream_remembers_only_lines_it_keeps(spark, workdir):
    src = f"{workdir}/in"
    raw_lines(spark, [line(), line(), line(qty=2), line(qty=0), line(price=0.0)]).coalesce(1).write.parquet(src)
    query = start_clean_lines(spark, src, f"{workdir}/clean", f"{workdir}/ckpt")
    query.awaitTermination()
    assert spark.read.parquet(f"{workdir}/clean").count() == 2
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) == 2
