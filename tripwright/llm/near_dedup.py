"""Groups of near-duplicate documents: SuperMinHash signatures, banding, exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.graph import connected_components
from tripwright.llm.staging import staged, unused
from tripwright.llm.text import mix, pieces, shingles, words


def shingle_sets(column: pa.Array, k: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each whole text."""
    hashes, first = shingles(words(column), k)
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def super_min_hash(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """A SuperMinHash signature for each set; rows of empty sets hold the largest value.

    Every element visits the slots in a random order of its own and brings j plus a
    random fraction to the j-th of them; a slot keeps the least it gets. Ranks of one
    element are all different, which lowers the variance of similarity
    estimates below that of independent hashes. A set is done once all slots are
    taken: what comes later is larger. All sets take their j-th step together.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    value = np.full(len(sets) * slots, np.iinfo(np.uint64).max, np.uint64)
    element = np.concatenate(sets) if len(sets) else np.zeros(0, np.uint64)
    row = np.repeat(np.arange(len(sets)), sizes)
    swaps: list[np.ndarray] = []
    for j in range(slots):
        if not len(element):
            break
        draw = mix(element + np.uint64((j + 1) * 0x9E3779B97F4A7C15 % 2**64))
        partner = j + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(slots - j) >> np.uint64(32)).astype(np.int16)
        # where a Fisher-Yates shuffle has the entry that step j draws
        place = partner.copy()
        for t in range(j - 1, -1, -1):
            np.copyto(place, t, where=swaps[t] == place)
        at = row * slots + place
        free = value[at] >= np.uint64(j) << np.uint64(32)
        np.minimum.at(value, at[free], (draw[free] >> np.uint64(32)) | np.uint64(j << 32))
        going = (value.reshape(-1, slots) == np.iinfo(np.uint64).max).any(axis=1)[row]
        if not going.all():
            element, row, swaps, partner = element[going], row[going], [s[going] for s in swaps], partner[going]
        swaps.append(partner)
    return value.reshape(-1, slots)


def _similar(a: int, b: np.ndarray, both: np.ndarray, percent: int) -> np.ndarray:
    return 100 * both >= percent * (a + b - both)


def spanning_links(sets: list[np.ndarray], percent: int, group: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links between similar sets that join all that are connected by such links.

    Each set is compared exactly with all sets it isn't yet connected with, so that in a
    large group of near copies, which soon is one, few comparisons remain.

    group: sets with the same number are known to be connected.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    first = np.concatenate([[0], np.cumsum(sizes)])
    distinct, ids = np.unique(np.concatenate(sets), return_inverse=True)
    mark = np.zeros(len(distinct), np.uint8)
    group = np.arange(len(sets)) if group is None else group.copy()
    links = []
    for i in np.argsort(-np.bincount(group, minlength=1)[group], kind="stable"):
        near = _similar(sizes[i], sizes, np.minimum(sizes, sizes[i]), percent)
        others = np.flatnonzero((group != group[i]) & near & (sizes > 0))
        if not len(others):
            continue
        starts = np.concatenate([[0], np.cumsum(sizes[others])])
        at = np.arange(starts[-1]) + np.repeat(first[others] - starts[:-1], sizes[others])
        mark[ids[first[i]: first[i + 1]]] = 1
        both = np.add.reduceat(mark[ids[at]], starts[:-1], dtype=np.int64)
        mark[ids[first[i]: first[i + 1]]] = 0
        found = others[_similar(sizes[i], sizes[others], both, percent)]
        met, which = np.unique(group[found], return_index=True)
        links += [(int(i), int(j)) for j in found[which]]
        group[np.isin(group, met)] = group[i]
    return links


def _links_of_block(k: int, percent: int):
    """Of one group's rows (set_id, part, text), the links as pairs of set ids."""

    def find(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        set_ids = table["set_id"].to_pylist()
        sets = [s for batch in table.select(["text"]).to_batches() for piece in pieces(batch, "text") for s in shingle_sets(piece["text"], k)]
        known: dict = {}
        group = np.array([known.setdefault(p if p is not None else i, len(known)) for i, p in zip(set_ids, table["part"].to_pylist(), strict=True)])
        links = spanning_links(sets, percent, group)
        return pa.table({"a": pa.array([set_ids[i] for i, _ in links], pa.binary()), "b": pa.array([set_ids[j] for _, j in links], pa.binary())})

    return find


def near_duplicates(
    docs: DataFrame, k: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
    bands: int = 32, rows: int = 5, block_shingles: int = 2_000_000,
) -> DataFrame:
    """Group documents whose sets of k-word shingles have a Jaccard similarity of `percent` or more.

    Texts with fewer than k words have one shingle of all their words. Null, empty and
    blank texts have none and are linked with nothing, not with each other either.

    1. Each text gets a digest of its set and a SuperMinHash signature of bands x rows
       slots. Equal sets go on as one.
    2. Sets that agree in a whole band are tied to the smallest of them, and what is tied
       makes a family. A pair at the threshold s is missed with probability (1 - s^rows)^bands.
    3. Within a family all that may be similar is compared on full sets, in blocks
       of about `block_shingles`. If a family has more, whatever isn't in its largest
       component by then is compared with all its blocks.
    4. Verified links make components.

    Returns (id_col, n_shingles, component_id, kept, row_hash), a row for each input row.
    component_id is the smallest id of the component, kept whether it is the row's own;
    a row without an id has the smallest id of its component, if any, and stays only
    where there is none. Rows repeated with one id share its fate. row_hash is the hash of
    a row's id and text.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                sets = shingle_sets(piece["text"], k)
                signature = super_min_hash(sets, bands * rows).reshape(len(sets), bands, rows)
                band = np.zeros((len(sets), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
                for i in range(rows):
                    band = mix(band * np.uint64(0xD6E8FEB86659FD93) + signature[:, :, i])
                digests = [np.array([s.sum(), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum()], np.uint64).tobytes() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays([
                    piece["id"], piece["row_hash"], pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, band.size + 1, bands, dtype=np.int32), band.view(np.int64).ravel()),
                ], ["id", "row_hash", "n_shingles", "set_id", "bands"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(id_col, text_col).alias("row_hash"), F.col(text_col).cast("string").alias("text"))
    signed = staged(texts.mapInArrow(sign, "id long, row_hash long, n_shingles long, set_id binary, bands array<long>"), "signatures")
    sets = staged(signed.where("set_id is not null").groupBy("set_id").agg(
        F.min("id").alias("id"), F.min(F.struct("row_hash", "bands")).alias("one"), F.first("n_shingles").alias("n")), "sets")

    banded = sets.select("set_id", F.explode("one.bands").alias("band"))
    pivots = banded.groupBy("band").agg(F.min("set_id").alias("pivot"), F.max("set_id").alias("last")).where("pivot < last")
    ties = banded.join(pivots, "band").select(F.col("set_id").alias("a"), F.col("pivot").alias("b"))
    families = connected_components(ties).select(F.col("node").alias("set_id"), F.col("component").alias("family"))

    members = families.join(sets.select("set_id", F.col("one.row_hash").alias("row_hash"), "n"), "set_id")
    blocks = members.groupBy("family").agg(F.ceil(F.sum("n") / block_shingles).alias("blocks"))
    members = members.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")))
    members = staged(members.join(texts.select("row_hash", "text"), "row_hash").select("set_id", "family", "n", "blocks", "block", "text"), "families")
    find = _links_of_block(k, percent)
    alone = F.lit(None).cast("binary").alias("part")
    links = staged(members.select("family", "block", "set_id", alone, "text").groupBy("family", "block").applyInArrow(find, "a binary, b binary"), "links")
    found = connected_components(links)
    large = members.where("blocks > 1")
    if not large.isEmpty():
        more = _links_between_blocks(large, found, find, block_shingles)
        found = connected_components(links.unionByName(more))

    joined = sets.join(found.withColumnRenamed("node", "set_id"), "set_id", "left").select("set_id", "id", F.coalesce("component", "set_id").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    labels = joined.join(smallest, "component").select("set_id", "component_id")
    own = F.when(F.col("set_id").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return signed.select("id", "n_shingles", "set_id", "row_hash").join(labels, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles", own.alias("component_id"), own.eqNullSafe(F.col("id")).alias("kept"), "row_hash")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row of each group of near_duplicates(), that with the smallest id, and all rows in none.

    Rows repeated with the same id and text are one; blank texts and rows without a
    near copy stay.
    """
    (row_hash,) = unused(docs, "_row_hash")
    kept = near_duplicates(docs, id_col=id_col, text_col=text_col, **options).where("kept").select(F.col("row_hash").alias(row_hash))
    return docs.withColumn(row_hash, F.xxhash64(id_col, text_col)).join(kept, row_hash, "left_semi").dropDuplicates([row_hash]).drop(row_hash)


def _links_between_blocks(large: DataFrame, found: DataFrame, find, block_shingles: int) -> DataFrame:
    """Links of families of several blocks: all outside the largest component against every block."""
    parts = large.join(found.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("part", F.coalesce("component", "set_id"))
    main = (parts.groupBy("family", "part").agg(F.sum("n").alias("size")).groupBy("family")
            .agg(F.max(F.struct("size", "part")).alias("top")).select("family", F.col("top.part").alias("main")))
    parts = parts.join(main, "family")
    rest = parts.where("part != main")
    shares = rest.groupBy("family").agg(F.ceil(F.sum("n") / block_shingles).alias("shares"))
    everyone = parts.join(shares, "family").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    against = (rest.join(shares, "family").withColumn("share", F.pmod(F.xxhash64("part", "set_id"), F.col("shares")))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    columns = ["family", "block", "share", "set_id", "part", "text"]
    both = everyone.select(*columns).unionByName(against.select(*columns))
    return both.groupBy("family", "block", "share").applyInArrow(find, "a binary, b binary")
