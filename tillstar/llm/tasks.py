"""Small helpers for work that runs inside Spark tasks on Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from ..session import checkpoint_root, scratch_path

#: A batch of texts is worked on in slices of about this many characters.
SLICE_CHARS = 8_000_000


def map_rows(df: DataFrame, work: Callable[[Iterator[dict]], Iterable[dict]], schema: str) -> DataFrame:
    """``df.mapInArrow`` for functions over column dictionaries.

    ``work`` gets an iterator of ``{column: list of values}`` and yields
    dictionaries of the same kind with the columns of ``schema``.
    """
    struct = _parse_datatype_string(schema)
    assert isinstance(struct, StructType)
    arrow = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in work(batch.to_pydict() for batch in batches):
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], type=f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, struct)


def text_slices(texts: list[bytes], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Index ranges of ``texts`` that hold about ``limit`` bytes each, at
    least one text in every range."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def share(df: DataFrame, value: object) -> Callable[[], object]:
    """Broadcasts an object of bounded size with its code, so executors need
    no installed package.  Tasks call the result once to get the object."""
    sent = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)


def frozen(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later
    uses neither recompute it nor depend on the executors that made it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table in the shared folder.  Unlike a checkpoint
    it is compressed, and Spark knows its size when it plans a join."""
    at = scratch_path(df.sparkSession, name)
    df.write.parquet(at)
    return df.sparkSession.read.parquet(at)
