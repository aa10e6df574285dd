"""Reading tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens import config

# Rows handed to Python at once while an intermediate table is written.  Whole texts
# travel in them, so Spark's default of 10,000 takes much memory in every task.
ARROW_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
ARROW_ROWS = 1_000
# Largest share of a result batch, in bytes, handed back to Spark at once.
BATCH_BYTES = 16_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of an input folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, what: str) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder and read back.

    Later steps start from these files, so nothing upstream is computed twice
    and a lost executor costs only its own tasks.  Every call writes to a new
    folder below ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    path = f"{config.checkpoint_dir(spark)}/loadlens/{what}-{uuid.uuid4().hex}"
    before = spark.conf.get(ARROW_ROWS_KEY)
    spark.conf.set(ARROW_ROWS_KEY, str(ARROW_ROWS))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(ARROW_ROWS_KEY, before)
    return spark.read.schema(df.schema).parquet(path)


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of every key in the given order.

    Spark applies the limit before the shuffle as well, so a key that holds a
    large share of all rows sends at most ``n`` rows per task.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_position", F.row_number().over(window)).where(F.col("_position") <= n).drop("_position")


def join_same(left: DataFrame, right: DataFrame, columns: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal ``columns``, where null equals null, keeping the left ones."""
    renamed = {c: f"_right_{c}" for c in columns}
    match = functools.reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(r)) for c, r in renamed.items()], F.lit(True))
    return left.join(right.withColumnsRenamed(renamed), match, how).drop(*renamed.values())


def in_parts(batches: Iterable[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """Record batches cut into parts of few rows, so that only their results are held at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def sliced(columns: dict[str, pa.Array]) -> Iterator[pa.RecordBatch]:
    """One record batch, cut so that no part is much larger than ``BATCH_BYTES``."""
    batch = pa.RecordBatch.from_pydict(columns)
    step = max(1, int(batch.num_rows * BATCH_BYTES / max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def texts_of(column: pa.Array) -> Iterable[str]:
    """The texts of an Arrow column, null as empty, one at a time."""
    return (value.as_py() or "" for value in column)
