"""Tables that jobs write once and read back, in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tripwright.workspace import checkpoint_root

#: Spark's setting that removes a query's shuffle files when it ends.
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_path(spark: SparkSession, label: str) -> str:
    """A fresh path under the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/corpus/{label}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write df as Parquet to the shared folder and read it back.

    The result has a short lineage that no lost executor can take away, and
    what reads it several times doesn't compute it again. The shuffle files behind it
    aren't needed any more and go once it is written.
    """
    spark = df.sparkSession
    path, before = shared_path(spark, label), spark.conf.get(_REMOVE_SHUFFLES, "false")
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, *names: str) -> list[str]:
    """The names with underscores put before them until no column of df is called so."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        out.append(name)
    return out
