"""Where jobs keep their tables: the store, audits, reports, models.

Everything a job writes lives under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), read from the session, so every executor sees it
and nothing lands on a machine-local disk. Each run takes a fresh folder of
its own, so concurrent runs never share files.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error when unset."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return root.rstrip("/")


@dataclass(frozen=True)
class Workspace:
    """Table locations of one pipeline run."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def store(self) -> str:
        return self.path("store")

    @property
    def audit(self) -> str:
        return self.path("batch_audit")

    @property
    def rejected(self) -> str:
        return self.path("rejected_requests")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine_json_lines")

    @property
    def rule_breaks(self) -> str:
        return self.path("rule_breaks")

    @property
    def quality_history(self) -> str:
        return self.path("quality_history")

    @property
    def models(self) -> str:
        return self.path("models")

    @property
    def ledger(self) -> str:
        return self.path("model_ledger")

    @property
    def experiments(self) -> str:
        return self.path("experiment_history")

    @property
    def streams(self) -> str:
        return self.path("streams")


def new_workspace(spark: SparkSession, label: str = "run") -> Workspace:
    """A fresh run folder under the shared checkpoint folder."""
    return Workspace(f"{checkpoint_root(spark)}/tripwright/{label}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)
