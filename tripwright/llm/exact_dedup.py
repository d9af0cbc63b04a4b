"""Removal of equal documents, with the most frequent texts resolved before the shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.staging import staged


def frequent_values(df: DataFrame, column: str, counters: int) -> DataFrame:
    """Every value that more than 2 / (counters + 1) of the rows hold, among at most `counters` values.

    Each partition keeps Misra-Gries counters: a value without one takes a free
    one, or else lowers all by one. A partition of n rows undercounts a value by
    n / (counters + 1) at most, and so do the sums over partitions.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict = {}
        for batch in batches:
            for entry in batch.column(0).value_counts():
                value, n = entry["values"].as_py(), entry["counts"].as_py()
                kept[value] = kept.get(value, 0) + n
            if len(kept) > counters:
                # lower all counters at once by the largest count that has to go
                cut = sorted(kept.values(), reverse=True)[counters]
                kept = {v: n - cut for v, n in kept.items() if n > cut}
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(kept), batch_type), pa.array(list(kept.values()), pa.int64())], [column, "n"])

    batch_type = pa.binary()
    rows = df.select(column)
    least = rows.count() / (counters + 1)
    summary = rows.mapInArrow(summarise, f"{column} binary, n long").groupBy(column).agg(F.sum("n").alias("n"))
    return summary.where(F.col("n") > least).select(column)


def _best() -> Column:
    """Orders rows of equal texts: most characters, then smallest id, then any one of repeated rows."""
    return F.struct("_length", F.col("_id").isNotNull().alias("_known"), F.bitwise_not("_id").alias("_low"), "_row")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = 1000) -> DataFrame:
    """Which document of each group of equal texts stays.

    Texts are equal if they are once all white space (space, tab to carriage
    return) is deleted; null is an empty text, and empty texts are one group. The
    longest original stays, among those the smallest id. Rows without an id come
    last. Of rows repeated with the same id exactly one stays.

    Texts become SHA-256 digests in the scan, and only these move. Digests that
    hold a large share of the rows are found with Misra-Gries counters; their best
    rows, `counters` at most, are broadcast, so that no copy of a hot text is
    shuffled. The other groups hold under 2 / (counters + 1) of all rows each and
    are resolved by an ordinary shuffle.

    Returns (id_col, keep_id, group_size, kept, text_sha256), a row for each input row.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    plain = F.translate(text, " \t\n\x0b\x0c\r", "")
    digests = staged(docs.select(
        F.col(id_col).cast("long").alias("_id"), F.char_length(text).cast("long").alias("_length"),
        F.unhex(F.sha2(plain, 256)).alias("_digest"), F.monotonically_increasing_id().alias("_row"),
    ), "digests")

    hot = F.broadcast(frequent_values(digests, "_digest", counters))
    winners = (digests.join(hot, "_digest", "left_semi").groupBy("_digest")
               .agg(F.max(_best()).alias("_top"), F.count("*").alias("group_size")))
    winners = staged(winners, "frequent-texts")
    frequent = digests.join(F.broadcast(winners), "_digest")
    group = Window.partitionBy("_digest")
    rest = (digests.join(F.broadcast(winners.select("_digest")), "_digest", "left_anti")
            .withColumn("_top", F.max(_best()).over(group)).withColumn("group_size", F.count("*").over(group)))
    return frequent.unionByName(rest).select(
        F.col("_id").alias(id_col),
        F.when(F.col("_top._known"), F.bitwise_not("_top._low")).alias("keep_id"),
        "group_size",
        (F.col("_row") == F.col("_top._row")).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"),
    )
