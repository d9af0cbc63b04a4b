"""From raw documents to shards of a training corpus.

Each stage takes (spark, docs, sf_dir) and returns the documents that go on; run()
writes what a stage keeps as Parquet and gives it to the next. sf_dir holds the tables
documents, labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwright.llm import jobs
from tripwright.llm.staging import staged

STAGES = [
    ("quality", jobs.keep_good),
    ("near duplicates", jobs.keep_one_of_near_copies),
    ("benchmark decontamination", jobs.keep_clean_of_benchmark),
    ("source mix", jobs.mix_documents),
    ("shards", jobs.shard_mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
