"""Shards of near equal size by histogram sort."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.staging import staged, unused

#: Sort keys have 63 bits: 40 of the text's hash, then 23 of the id's.
KEY_BITS, TEXT_BITS = 63, 40
#: Each round looks at so many more bits of the keys, and so gets at most 4096 counts for each boundary.
ROUND_BITS = 12


def sort_key(id_col: str, text: Column) -> Column:
    """Places rows in hash order, equal texts next to each other, and these by id."""
    low = KEY_BITS - TEXT_BITS
    part = F.shiftleft(F.xxhash64(text).bitwiseAND((1 << TEXT_BITS) - 1), low)
    return part.bitwiseOR(F.xxhash64(F.col(id_col), text).bitwiseAND((1 << low) - 1))


@dataclass
class _Boundary:
    """A boundary under search: it lies at or after `start`, within the bin of `bits` bits there."""

    target: float
    start: int = 0
    below: int = 0
    bits: int = 0
    done: bool = False


def find_boundaries(keys: DataFrame, shards: int, tolerance: float, split_above: float) -> list[int]:
    """Keys that cut the rows (key, size) into shards of near equal total size.

    Each round counts the exact sizes in narrower bins of the keys around every open
    boundary, 2**ROUND_BITS for each, and moves on into the bin that holds its
    target. A boundary is final once the sizes below it miss the target by
    `tolerance` of a shard at most. Equal texts are parted only if together they
    exceed `split_above` of a shard.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    each = total / shards
    open_ = boundaries = [_Boundary(each * i) for i in range(1, shards)]
    while open_ := [b for b in open_ if not b.done]:
        bits = open_[0].bits
        step = min(ROUND_BITS, (TEXT_BITS if bits < TEXT_BITS else KEY_BITS) - bits)
        rows = keys
        if bits:
            rows = keys.where(F.shiftright("key", KEY_BITS - bits).isin(*{b.start >> (KEY_BITS - bits) for b in open_}))
        width = KEY_BITS - bits - step
        counted = rows.groupBy(F.shiftright("key", width).alias("bin")).agg(F.sum("size").alias("size")).collect()
        sizes = sorted((r["bin"], r["size"]) for r in counted)
        for b in open_:
            inside = [(k, n) for k, n in sizes if k >> step == b.start >> (width + step)] if bits else sizes
            for bin_, size in inside:
                if b.below + size >= b.target:
                    break
                b.below += size
            else:
                b.start, b.done = (b.start >> (width + step)) + 1 << (width + step), True
                continue
            b.start, b.bits = bin_ << width, bits + step
            before, after = b.target - b.below, b.below + size - b.target
            whole = b.bits == KEY_BITS or b.bits == TEXT_BITS and size <= split_above * each
            if whole or min(before, after) <= tolerance * each:
                b.done = True
                if after < before:
                    b.start += 1 << width
    return [min(b.start, (1 << KEY_BITS) - 1) for b in boundaries]


def shard_documents(
    docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
    tolerance: float = 0.002, split_above: float = 0.01, block_bytes: int = 1 << 25,
) -> DataFrame:
    """Deal all rows into shards 0 to shards - 1 of near equal size.

    A row's size is the UTF-8 bytes of its text (null: none) plus 1. Rows are in hash
    order, equal texts together; boundaries come from find_boundaries(). The texts
    move once, to their place: (shard, block) with about `block_bytes` each, so that
    neither a shard nor a group of equal texts is one task's work. Repeated rows and
    null ids are rows like others. An empty table stays empty.

    Returns docs with the columns shard (int) and slot (long, gapless from 0 in each
    shard); columns of these names are replaced.
    """
    docs = docs.drop("shard", "slot")
    key, block, offset = unused(docs, "_key", "_block", "_offset")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keys = staged(docs.select(sort_key(id_col, text).alias("key"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size")), "shard-keys")
    boundaries = find_boundaries(keys, shards, tolerance, split_above)
    blocks = max(1, (keys.agg(F.sum("size")).first()[0] or 0) // (shards * block_bytes))

    def place(k: Column) -> tuple[Column, Column]:
        shard = sum((F.when(k >= b, 1).otherwise(0) for b in boundaries), F.lit(0)).cast("int")
        return shard, F.pmod(F.xxhash64(k), F.lit(blocks)).cast("int")

    shard, part = place(F.col("key"))
    before = Window.partitionBy("shard").orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keys.groupBy(shard.alias("shard"), part.alias(block)).agg(F.count("*").alias("n"))
               .select("shard", block, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(offset)))
    shard, part = place(F.col(key))
    placed = docs.withColumn(key, sort_key(id_col, text)).withColumn("shard", shard).withColumn(block, part)
    within = Window.partitionBy("shard", block).orderBy(key, F.xxhash64(F.col(id_col)))
    return (placed.withColumn("slot", F.row_number().over(within)).join(offsets, ["shard", block])
            .select(*docs.columns, "shard", (F.col("slot") - 1 + F.col(offset)).alias("slot")))
