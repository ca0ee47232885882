"""Helpers shared by the text operators: texts in Arrow batches, and tables written between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posrent.session import run_folder

# Result column types: Spark's and Arrow's.
LONG = (T.LongType(), pa.int64())
INT = (T.IntegerType(), pa.int32())
DOUBLE = (T.DoubleType(), pa.float64())
BOOLEAN = (T.BooleanType(), pa.bool_())
STRING = (T.StringType(), pa.string())
BINARY = (T.BinaryType(), pa.binary())
LONGS = (T.ArrayType(T.LongType()), pa.list_(pa.int64()))

SLICE_BYTES = 4 << 20


def map_texts(docs: DataFrame, keep: list[str], results: dict[str, tuple],
              start: Callable[[], Callable[[list[bytes | None]], list[list]]], text: str = "text") -> DataFrame:
    """The ``keep`` columns of ``docs`` with result columns worked out from each whole text.

    ``start`` is called once per task and returns a function from a list of
    UTF-8 texts (None for null) to one list per result column. A kept column
    named like a result gives way to it.
    """
    keep = [c for c in keep if c not in results]
    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField(n, t[0]) for n, t in results.items()])
    kinds = [t[1] for t in results.values()]
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in slices(batch):
                made = work(part.column(len(keep)).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    part.columns[:-1] + [pa.array(v, k) for v, k in zip(made, kinds, strict=True)], names)

    texts = F.col(text).cast("string").cast("binary").alias("text as bytes")
    return docs.select(*[F.col(f"`{c}`") for c in keep], texts).mapInArrow(run, schema)


def map_columns(df: DataFrame, keep: list[str], inputs: list[str], results: dict[str, tuple],
                work: Callable[..., Iterator[tuple]]) -> DataFrame:
    """The ``keep`` columns of ``df`` with result columns that ``work`` makes from lists of the ``inputs``, a tuple a row.

    A kept column named like a result gives way to it.
    """
    keep = [c for c in keep if c not in results]
    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(n, t[0]) for n, t in results.items()])
    kinds, names = [t[1] for t in results.values()], schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = list(work(*(column.to_pylist() for column in part.columns[len(keep):])))
                made = zip(*rows) if rows else [[] for _ in kinds]
                yield pa.RecordBatch.from_arrays(
                    part.columns[:len(keep)] + [pa.array(v, k) for v, k in zip(made, kinds, strict=True)], names)

    return df.select(*[F.col(f"`{c}`") for c in [*keep, *inputs]]).mapInArrow(run, schema)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about 4 MB, so that long texts are not all unpacked at once."""
    parts = max(1, min(batch.num_rows, batch.nbytes // SLICE_BYTES))
    step = -(-batch.num_rows // parts) or 1
    for at in range(0, batch.num_rows, step):
        yield batch.slice(at, step)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder under the shared checkpoint folder and read back.

    Later steps then start from files that outlive any executor, and Spark
    knows their size when it plans joins.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
