"""Mixing of sources to target weights by a low-discrepancy schedule of equal blocks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.rows import row_identity, running_total
from tripwright.llm.staging import staged, unused
from tripwright.llm.text import SPACES

#: Bits of the points of the schedule.
POINT_BITS = 48


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


@dataclass(frozen=True)
class Mix:
    """What mix_sources() finds.

    documents: key, copy (see row_identity), doc_id, size, source_size, target, taken.
    pieces: slot, key, copy, doc_id, round, from_word, to_word - the words that each slot takes; round
    counts how often the document was gone through before.
    """

    documents: DataFrame
    pieces: DataFrame


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source (source, source_size), with source_no by code point, null last.

    `share` of all words is split by weight. A source gets `most` times its size at
    most; what is over goes to the others by weight. The level that fills the
    budget is the largest that any prefix of sources capped in order of size by weight gives.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cap = F.col("source_size") * F.lit(float(most))
    no = F.row_number().over(by_name) - 1
    ranked = (sources.withColumn("source_no", no).withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("source_no") % len(weights) + 1))
              .withColumn("cap", cap).withColumn("ratio", F.col("cap") / F.col("weight")))
    by_ratio = Window.orderBy("ratio", "source_no")
    everything = Window.partitionBy()
    capped = F.coalesce(F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    levelled = ranked.withColumn("level", (budget - capped) / open_weight)
    return levelled.select("source", "source_no", "source_size",
                           F.least("cap", F.col("weight") * F.max("level").over(everything)).alias("target"))


def van_der_corput(n: Column) -> Column:
    """The point of [0, 1) with the bits of n in reverse order behind the point."""
    mirrored = F.reverse(F.lpad(F.bin(n), POINT_BITS, "0"))
    return F.conv(mirrored, 2, 10).cast("double") / F.lit(float(2**POINT_BITS))


def schedule(targets: DataFrame, slots: int, cells: int = 1 << 12, chunk_slots: int = 1 << 16) -> DataFrame:
    """Slots 0, 1, 2, ... with their source_no and their rank among the source's slots.

    Slot n goes to the source in whose stretch of the cumulated targets point n
    lies, so that every run of slots has nearly the mix of the whole. Small sources without a
    slot get one at the end. Points meet only the stretches that reach into their cell of [0, 1).
    """
    spark = targets.sparkSession
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = (targets.where("target > 0").withColumn("sum", F.sum("target").over(before))
                 .withColumn("upto", F.col("sum") / F.max("sum").over(Window.partitionBy()))
                 .withColumn("from", F.lag("upto", 1, 0.0).over(Window.orderBy("source_no"))).select("source_no", "from", "upto"))
    cell = lambda point: F.floor(point * cells)
    reached = stretches.withColumn("cell", F.explode(F.sequence(cell(F.col("from")), cell(F.col("upto")))))
    points = spark.range(slots).select(F.col("id").alias("slot"), van_der_corput(F.col("id")).alias("point")).withColumn("cell", cell(F.col("point")))
    dealt = points.join(reached, "cell").where("point >= `from` and point < upto").select("slot", "source_no")
    dealt = staged(dealt, "mix-slots")
    dealt = dealt.unionByName(stretches.join(dealt, "source_no", "left_anti").select((F.lit(slots) + F.col("source_no")).alias("slot"), "source_no"))
    dealt = dealt.withColumn("chunk", F.floor(F.col("slot") / chunk_slots)).withColumn("one", F.lit(1))
    return running_total(dealt, "source_no", "chunk", ["slot"], "one", "rank").select("slot", "source_no", "rank")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", block_words: int = 1024, least_slots: int = 1 << 18,
    chunk_rows: int = 100_000,
) -> Mix:
    """Choose which words of which documents make a mix with given weights of the sources.

    The weights go to sources in code-point order, null last, and repeat. schedule() deals
    slots to the sources by their targets. The documents of each source stand in hash order, one
    after the other, and after the last the first again; each of the source's slots takes the next block
    of this stream. Blocks are equally long for all sources: block_words words, or less where the
    mix would have fewer than least_slots of them. So the number of its slots decides what a source gives,
    which is some blocks from its target at most, and no document is taken more often than `most`
    times. Runs agree, as nothing depends on the order of rows.

    Null and empty texts have size 0 and are never taken. Repeated rows are rows like others.
    """
    text = _text(text_col)
    sized = row_identity(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), F.xxhash64(text).alias("text_hash"),
        F.regexp_count(text, F.lit(f"[^{SPACES}]+")).cast("long").alias("size"),
    ), ["doc_id", "source", "text_hash"], "key", "copy")
    sized = staged(sized, "mix-sizes")
    sources = staged(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "mix-targets")
    chunks = max(1, sized.count() // chunk_rows)
    placed = (sized.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
              .select("key", "copy", "doc_id", "size", "source_size", "target", "source_no")
              .withColumn("chunk", F.pmod(F.xxhash64("key"), F.lit(chunks))))
    placed = staged(running_total(placed, "source_no", "chunk", ["key", "copy"], "size", "start"), "mix-streams")

    total = sources.agg(F.sum("target")).first()[0] or 0.0
    block = max(1, min(block_words, int(total // least_slots)))
    slots = staged(schedule(sources, round(total / block)), "mix-schedule")
    words = F.least(F.col("blocks") * block, F.floor(F.col("source_size") * F.lit(float(most)))).alias("words")
    streams = slots.groupBy("source_no").agg(F.count("*").alias("blocks")).join(sources, "source_no").select("source_no", words)
    rounds = (placed.where("size > 0").join(streams, "source_no")
              .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(int(-(-most // 1))))))
              .withColumn("begin", F.col("start") + F.col("round") * F.col("source_size"))
              .withColumn("end", F.least(F.col("begin") + F.col("size"), "words")).where("begin < end")
              .withColumn("rank", F.explode(F.sequence(F.floor(F.col("begin") / block), F.floor((F.col("end") - 1) / block)))))
    low, high = F.greatest("begin", F.col("rank") * block), F.least("end", (F.col("rank") + 1) * block)
    pieces = (rounds.join(slots, ["source_no", "rank"])
              .select("slot", "key", "copy", "doc_id", "round", (low - F.col("begin")).alias("from_word"), (high - F.col("begin")).alias("to_word")))
    taken = pieces.groupBy("key", "copy").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    documents = placed.join(taken, ["key", "copy"], "left").select(
        "key", "copy", "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    return Mix(documents, pieces)


def draw_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The rows of docs as often as mix_sources() takes them, in the order of their slots.

    Every long run of rows so has nearly the target mix. Texts stay whole: a document that is taken
    in part, as the last one of a source may be, is there if at least half of it is taken.
    """
    text_hash, key, copy, slot = unused(docs, "_text_hash", "_key", "_copy", "_slot")
    mix = mix_sources(docs, id_col=id_col, text_col=text_col, source_col=source_col, **options)
    taken = (mix.pieces.groupBy("key", "copy", "round").agg(F.min_by("slot", "from_word").alias(slot), F.sum(F.col("to_word") - F.col("from_word")).alias("words"))
             .join(mix.documents.select("key", "copy", "size"), ["key", "copy"]).where(F.col("words") * 2 >= F.col("size"))
             .select(F.col("key").alias(key), F.col("copy").alias(copy), slot))
    hashed = docs.withColumn(text_hash, F.xxhash64(_text(text_col)))
    rows = row_identity(hashed, [id_col, source_col, text_hash], key, copy)
    return rows.join(taken, [key, copy]).orderBy(slot, key, copy).select(*docs.columns)
