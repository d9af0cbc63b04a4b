"""The append-only trip store.

A Parquet table partitioned by ``_batch_id``. Every stored row carries a dense
``_row_id`` (0, 1, 2, ... in insertion order) so that positional slices of the
store are plain range predicates that prune row groups. A batch is written
with dynamic partition overwrite: writing the same batch again replaces its
own partition, so a retried or replayed write never stores rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.functions.stats import dense_index
from tripwright.schema import STORE_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA
from tripwright.workspace import path_exists

STORE_COLUMNS = [f.name for f in STORE_SCHEMA.fields]


class SchemaMismatch(ValueError):
    """A batch's columns differ from the store's."""


def check_batch_schema(batch: T.StructType, store: T.StructType = TRIP_SCHEMA) -> None:
    """Match a batch to the store by column name and type; raise on any difference."""
    want = {f.name: f.dataType for f in store.fields}
    got = {f.name: f.dataType for f in batch.fields}
    missing = sorted(set(want) - set(got))
    extra = sorted(set(got) - set(want))
    wrong = sorted(c for c in want if c in got and got[c] != want[c])
    if missing or extra or wrong:
        raise SchemaMismatch(f"batch rejected: missing {missing}, extra {extra}, differently typed {wrong}")


class TripStore:
    """Reads and writes the trip store at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], STORE_SCHEMA)
        return self.spark.read.schema(STORE_SCHEMA).parquet(self.path).select(*STORE_COLUMNS)

    def count(self) -> int:
        return self.read().count()

    def rows_before(self, batch_id: int) -> int:
        """Stored rows of batches earlier than ``batch_id`` (partition-pruned)."""
        return self.read().where(F.col("_batch_id") < batch_id).count()

    def write(self, rows: DataFrame) -> None:
        """Write rows that already carry _row_id and _batch_id, replacing their batches.

        Rows numbered by dense_index() within _batch_id lie in blocks, each in order and in one task. They are
        written as they lie: a large batch takes many tasks, and no row is sent or sorted again.
        """
        (rows.select(*STORE_COLUMNS)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_batch_id").parquet(self.path))

    def append_batches(self, batches: DataFrame, batch_col: str, order_col: str, block_rows: int = 1 << 17) -> None:
        """Append keyed batches: ids continue after the stored rows, in batch then order_col order.

        The batch's trip columns must match the store schema exactly.
        """
        check_batch_schema(batches.select(*[c for c in batches.columns if c not in (batch_col, order_col)]).schema)
        base = self.count()
        self.write(dense_index(batches.withColumnRenamed(batch_col, "_batch_id"), ["_batch_id"], order_col, "_row_id", block_rows, base))

    def fetch_range(self, start: int = 0, end: int | None = None) -> DataFrame:
        """Stored rows with start <= _row_id < end (open-ended without an end)."""
        if start is None or start < 0:
            raise ValueError(f"store range start must be >= 0, got {start}")
        if end is not None and end < start:
            raise ValueError(f"store range end {end} is below start {start}")
        cond = F.col("_row_id") >= start
        if end is not None:
            cond = cond & (F.col("_row_id") < end)
        return self.read().where(cond)
