"""Exact k-nearest-neighbour regression without comparing all pairs.

Rows are encoded by a recipe: four scaled coordinates u and one-hot
indicators. Training rows are grouped into blocks by their (passenger_count,
vendor_id) combination; between a query and a block the indicator part of
the distance is a constant ``pen`` (the number of differing indicator
positions), so only the coordinates need a spatial search. Each block is cut into
tiles of about ``TILE_ROWS`` rows at medians, which a small share of the rows shows.

1. Bound: each query meets the tile around it, in its own block or, where that is
   small, in the largest one. The k-th distance found there is an upper bound on the true one.
2. Search: the query goes to every other tile, of any block, that lies within its bound.

Every true neighbour lies within the bound, so the result is exact; ties go to the
smaller _row_id. A task holds one tile and at most about ``TILE_ROWS`` queries, and finds
their neighbours in the same way in boxes of ``BOX_ROWS`` rows. Several contexts
(recipe x fold) run in one plan, keyed by ``ctx``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.operators.preprocess import Recipe
from tripwright.schema import COORDINATES
from tripwright.workspace import new_workspace

#: Rows of a tile, about; one row in SHOWN of them shows where to cut.
TILE_ROWS = 1 << 15
SHOWN = 1 << 9
BOX_ROWS = 1 << 8
INPUTS = [*COORDINATES, "passenger_count", "vendor_id"]
U = ["u0", "u1", "u2", "u3"]
FOUND = "array<struct<dist: double, _row_id: bigint, label: double>>"


def encode(rows: DataFrame, recipe: Recipe, ctx: int, keep: list[str]) -> DataFrame:
    """(ctx, keep..., u0..u3, pc, vc) with scaled coordinates and raw category codes."""
    return rows.select(F.lit(ctx).alias("ctx"), *keep,
                       *[recipe.scaled(c).alias(f"u{i}") for i, c in enumerate(COORDINATES)],
                       F.col("passenger_count").alias("pc"), F.col("vendor_id").alias("vc"))


def penalty_table(spark, recipes: dict[int, Recipe], blocks: dict[int, list[tuple]],
                  query_combos: dict[int, list[tuple]]) -> DataFrame:
    """Indicator distance between every query combination and every training block, per context.

    A category unseen by the recipe encodes as zeros, so it differs from every
    block only in that block's own indicator.
    """
    rows = []
    for ctx, rec in recipes.items():
        kp, kv = rec.kept_categories("passenger_count"), rec.kept_categories("vendor_id")

        def ind(p, v):
            return [1 if p == c else 0 for c in kp] + [1 if v == c else 0 for c in kv]

        for (bp, bv) in blocks.get(ctx, []):
            for p, v in query_combos.get(ctx, []):
                pen = sum(abs(a - b) for a, b in zip(ind(p, v), ind(bp, bv)))
                rows.append((ctx, p, v, bp, bv, float(pen)))
    return spark.createDataFrame(rows, "ctx int, qpc bigint, qvc bigint, bpc bigint, bvc bigint, pen double")


@dataclass
class Boxes:
    """Space cut into boxes, one below another: rows with u[axis] <= at go to `child`, others to the node after it."""

    axis: np.ndarray  # -1 in boxes that aren't cut
    at: np.ndarray
    child: np.ndarray
    box: np.ndarray  # number of the box at such a node
    low: np.ndarray  # corners of each box
    high: np.ndarray

    def find(self, x: np.ndarray) -> np.ndarray:
        """The box of each row."""
        node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        while len(rows := rows[self.axis[node[rows]] >= 0]):
            on = node[rows]
            node[rows] = self.child[on] + (x[rows, self.axis[on]] > self.at[on])
        return self.box[node]


def cut(x: np.ndarray, size: float) -> Boxes:
    """Cut at medians until no box has more than `size` rows, unless they are all in one place."""
    nodes, waiting = [[-1, 0.0, 0, 0]], [(0, x, np.full(4, -np.inf), np.full(4, np.inf))]
    low, high = [], []
    while waiting:
        i, rows, least, most = waiting.pop()
        spread = np.ptp(rows, axis=0) if len(rows) > size else np.zeros(4)
        if not spread.any():
            nodes[i][3] = len(low)
            low.append(least)
            high.append(most)
            continue
        usual = np.subtract(*np.percentile(rows, [90, 10], axis=0))  # a few rows far out don't count
        axis = int((usual if usual.any() else spread).argmax())
        values = rows[:, axis]
        at = np.partition(values, len(values) // 2)[len(values) // 2]
        if at == values.max():
            at = values[values < at].max()
        nodes[i][:3] = axis, at, len(nodes)
        for side, below in ((values <= at, True), (values > at, False)):
            corner = (most if below else least).copy()
            corner[axis] = at
            waiting.append((len(nodes), rows[side], least if below else corner, corner if below else most))
            nodes.append([-1, 0.0, 0, 0])
    axis, at, child, box = map(np.array, zip(*nodes))
    return Boxes(axis, at, child, box, np.array(low), np.array(high))


def _sum(parts: Iterator[np.ndarray], pen: np.ndarray, p: int) -> np.ndarray:
    total = 0.0
    for gap in parts:
        total = total + (np.abs(gap) if p == 1 else gap * gap)
    return total + pen if p == 1 else np.sqrt(total + pen)


def distances(q: np.ndarray, x: np.ndarray, pen: np.ndarray, p: int) -> np.ndarray:
    """From each query to each row."""
    return _sum((q[:, i, None] - x[None, :, i] for i in range(4)), pen[:, None], p)


def within(q: np.ndarray, most: np.ndarray, pen: np.ndarray, low: np.ndarray, high: np.ndarray, p: int) -> np.ndarray:
    """Whether each query's bound reaches each box."""
    gaps = (np.maximum(np.maximum(low[None, :, i] - q[:, i, None], q[:, i, None] - high[None, :, i]), 0) for i in range(4))
    return _sum(gaps, pen, p) <= (most * (1 + 1e-9) + 1e-12)[:, None]


def nearest(q: np.ndarray, most: np.ndarray, pen: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int,
            p: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest rows of each query that are no farther than `most`: query, row and distance, in order."""
    boxes = cut(x, BOX_ROWS)
    home = boxes.find(x)
    order = np.argsort(home, kind="stable")
    first = np.searchsorted(home[order], np.arange(len(boxes.low)))
    members = np.split(order, first[1:])
    low, high = np.minimum.reduceat(x[order], first), np.maximum.reduceat(x[order], first)
    found, around = [], boxes.find(q)
    by_box = np.argsort(around, kind="stable")  # queries that are searched together should reach the same boxes
    for at in np.split(by_box, range(1 << 11, len(q), 1 << 11)):
        u, bound, extra, near = q[at], most[at], pen[at], around[at]
        for box in np.unique(near):
            if len(members[box]) >= k:
                mine = np.flatnonzero(near == box)
                kth = np.partition(distances(u[mine], x[members[box]], extra[mine], p), k - 1, axis=1)[:, k - 1]
                bound[mine] = np.minimum(bound[mine], kth)
        reached = within(u, bound, extra[:, None], low, high, p)
        parts = []
        for box in np.flatnonzero(reached.any(axis=0)):
            mine = np.flatnonzero(reached[:, box])
            d = distances(u[mine], x[members[box]], extra[mine], p)
            i, j = np.nonzero(d <= bound[mine, None])
            parts.append((mine[i], members[box][j], d[i, j]))
        if parts:
            query, row, d = map(np.concatenate, zip(*parts))
            by = np.lexsort((ids[row], d, query))
            query, row, d = query[by], row[by], d[by]
            kept = np.arange(len(query)) - np.searchsorted(query, query) < k
            found.append((at[query[kept]], row[kept], d[kept]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    query, row, d = map(np.concatenate, zip(*found))
    by = np.argsort(query, kind="stable")
    return query[by], row[by], d[by]


def _matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.column_stack([batch[c].to_numpy() if isinstance(batch, pa.Table) else batch[c].to_numpy(zero_copy_only=False) for c in U])


@dataclass
class Tiles:
    """The tiles of every context's blocks, numbered through."""

    blocks: dict[int, dict[tuple, tuple[int, int, Boxes]]]  # by context and (pc, vc): rows, first tile, tiles
    pens: dict[tuple, dict[tuple, float]]  # by (context, pc, vc) of a query: by (pc, vc) of a block

    def of_rows(self, batch: pa.RecordBatch) -> np.ndarray:
        """The tile of each training row."""
        x, out = _matrix(batch), np.zeros(batch.num_rows, np.int64)
        for (ctx, *block), rows in _combinations(batch):
            _, first, boxes = self.blocks[ctx][tuple(block)]
            out[rows] = first + boxes.find(x[rows])
        return out

    def around(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Where queries begin: query, tile and pen."""
        x = _matrix(batch)
        for (ctx, *own), rows in _combinations(batch):
            blocks, pens = self.blocks.get(ctx, {}), self.pens.get((ctx, *own))
            if blocks and pens:
                block = tuple(own)
                if block not in blocks or blocks[block][0] < TILE_ROWS:
                    block = max(blocks, key=lambda b: blocks[b][0])
                _, first, boxes = blocks[block]
                yield rows, first + boxes.find(x[rows]), np.full(len(rows), pens[block])

    def others(self, batch: pa.RecordBatch, p: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Further tiles within the bounds of queries: query, tile and pen."""
        x, most, seen = _matrix(batch), batch["most"].to_numpy(), batch["tile"].to_numpy()
        for (ctx, *own), members in _combinations(batch):
            for block, (_, first, boxes) in self.blocks[ctx].items():
                pen = self.pens[(ctx, *own)][block]
                near = members[most[members] * (1 + 1e-9) + 1e-12 >= (pen if p == 1 else np.sqrt(pen))]
                step = max(1, (1 << 20) // len(boxes.low))
                for rows in (near[i:i + step] for i in range(0, len(near), step)):
                    i, tile = np.nonzero(within(x[rows], most[rows], pen, boxes.low, boxes.high, p))
                    new = seen[rows[i]] != first + tile
                    yield rows[i][new], first + tile[new], np.full(int(new.sum()), pen)


def _combinations(batch: pa.RecordBatch) -> Iterator[tuple[tuple, np.ndarray]]:
    """The rows of each (ctx, pc, vc) without nulls."""
    keys = batch.select(["ctx", "pc", "vc"]).to_pandas()
    return iter(keys.groupby(["ctx", "pc", "vc"]).indices.items())


def cut_tiles(train: DataFrame, queries: DataFrame, recipes: dict[int, Recipe]) -> Tiles:
    """Tiles for training rows, and the indicator distances of queries to their blocks."""
    sizes, combos = {}, {}
    for ctx, pc, vc, n in train.where("pc is not null and vc is not null").groupBy("ctx", "pc", "vc").count().collect():
        sizes.setdefault(ctx, {})[pc, vc] = n
    for ctx, pc, vc in queries.select("ctx", "pc", "vc").distinct().collect():
        combos.setdefault(ctx, []).append((pc, vc))
    pens = {}
    for r in penalty_table(train.sparkSession, recipes, {ctx: list(b) for ctx, b in sizes.items()}, combos).collect():
        pens.setdefault((r.ctx, r.qpc, r.qvc), {})[r.bpc, r.bvc] = r.pen
    shown = {}
    if any(n > TILE_ROWS for blocks in sizes.values() for n in blocks.values()):
        some = train.where(F.pmod(F.xxhash64("_row_id"), F.lit(SHOWN)) == 0).select("ctx", "pc", "vc", *U).toArrow().to_pandas()
        shown = {key: rows[U].to_numpy() for key, rows in some.groupby(["ctx", "pc", "vc"])}
    tiles, n_tiles = {}, 0
    for ctx, blocks in sizes.items():
        for block, n in blocks.items():
            boxes = cut(shown.get((ctx, *block), np.zeros((0, 4))) if n > TILE_ROWS else np.zeros((0, 4)), TILE_ROWS / SHOWN)
            tiles.setdefault(ctx, {})[block] = n, n_tiles, boxes
            n_tiles += len(boxes.low)
    return Tiles(tiles, pens)


def _visits(queries: DataFrame, tiles: Callable) -> DataFrame:
    """A row for each tile that a query goes to, with the indicator distance to its block."""
    kept = [f for f in queries.schema if f.name not in ("tile", "found")]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, tile, pen in tiles(batch):
                sent = batch.select([f.name for f in kept]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(tile, pa.int64()), pa.array(pen, pa.float64())], [*sent.schema.names, "tile", "pen"])

    return queries.mapInArrow(send, T.StructType([*kept, T.StructField("tile", T.LongType()), T.StructField("pen", T.DoubleType())]))


def _search(visits: DataFrame, train: DataFrame, tile_of, k: int, p: int) -> DataFrame:
    """visits, which must be stored, with the nearest rows ``found`` in each tile; ``most`` becomes the k-th distance, where there is one.

    Where many queries go to a tile, they are dealt into parts, each of which gets the tile's rows.
    """
    spark = visits.sparkSession
    parts = {tile: -(-n // TILE_ROWS) for tile, n in visits.groupBy("tile").count().collect()}
    shared = spark.sparkContext.broadcast(parts)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile = tile_of(batch)
            copies = np.array([shared.value.get(t, 0) for t in tile.tolist()], np.int64)
            rows = np.repeat(np.arange(len(tile)), copies)
            part = np.arange(len(rows)) - np.repeat(np.cumsum(copies) - copies, copies)
            sent = batch.select(["_row_id", "label", *U]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(tile[rows]), pa.array(part)], [*sent.schema.names, "tile", "part"])

    def match(asked: pa.Table, rows: pa.Table) -> pa.Table:
        most = asked["most"].to_numpy()
        query, row, dist = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        if asked.num_rows and rows.num_rows:
            query, row, dist = nearest(_matrix(asked), most, asked["pen"].to_numpy(), _matrix(rows), rows["_row_id"].to_numpy(), k, p)
        n = np.bincount(query, minlength=asked.num_rows)
        ends = np.cumsum(n)
        full = n == k
        most = most.copy()
        most[full] = dist[ends[full] - 1]
        near = rows.select(["_row_id", "label"]).take(pa.array(row)).combine_chunks()
        pairs = pa.StructArray.from_arrays([pa.array(dist), *[pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in near.columns]],
                                           names=["dist", "_row_id", "label"])
        found = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pairs)
        return (asked.select([c for c in asked.column_names if c not in ("most", "pen", "part")])
                .append_column("most", pa.array(most)).append_column("found", found))

    several = spark.createDataFrame([(t, n) for t, n in parts.items() if n > 1], "tile bigint, _parts bigint")
    asked = visits.join(F.broadcast(several), "tile", "left").withColumn(
        "part", F.pmod(F.xxhash64("qid"), F.coalesce("_parts", F.lit(1)))).drop("_parts")
    dealt = train.where("pc is not null and vc is not null").mapInArrow(deal, "_row_id bigint, label double, u0 double, u1 double, u2 double, u3 double, tile bigint, part bigint")
    fields = [f for f in asked.schema if f.name not in ("most", "pen", "part")]
    schema = T.StructType([*fields, T.StructField("most", T.DoubleType()), T.StructField("found", T.DataType.fromDDL(FOUND))])
    return asked.groupBy("tile", "part").cogroup(dealt.groupBy("tile", "part")).applyInArrow(match, schema)


def neighbours(queries: DataFrame, train: DataFrame, recipes: dict[int, Recipe], k: int, p: int) -> DataFrame:
    """Top-k training rows per query: (ctx, qid, rank, _row_id, dist, label).

    ``queries``: ctx, qid, u0..u3, pc, vc. ``train``: ctx, _row_id, label, u0..u3, pc, vc. Both are read
    more than once. Of training rows with equal inputs the first k are enough, see first_copies().
    """
    spark, ws = queries.sparkSession, new_workspace(queries.sparkSession, "neighbours")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(ws.path(name))
        return spark.read.parquet(ws.path(name))

    tiles = spark.sparkContext.broadcast(cut_tiles(train, queries, recipes))
    tile_of = lambda batch: tiles.value.of_rows(batch)
    begun = stored(_visits(queries.withColumn("most", F.lit(float("inf"))), lambda batch: tiles.value.around(batch)), "begun")
    first = stored(_search(begun, train, tile_of, k, p), "first")
    further = stored(_visits(first, lambda batch: tiles.value.others(batch, p)), "further")
    lists = first.select("ctx", "qid", "found").unionByName(_search(further, train, tile_of, k, p).select("ctx", "qid", "found"))
    best = lists.groupBy("ctx", "qid").agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k).alias("found"))
    return stored(best, "found").select("ctx", "qid", F.posexplode("found").alias("rank", "near")).select(
        "ctx", "qid", (F.col("rank") + 1).alias("rank"), "near._row_id", "near.dist", "near.label")


def first_copies(rows: DataFrame, k: int, by: tuple[str, ...] = ()) -> DataFrame:
    """The first k of rows with equal inputs (and columns ``by``), stored: no other can be among k neighbours."""
    place = F.row_number().over(Window.partitionBy(*INPUTS, *by).orderBy("_row_id"))
    path = new_workspace(rows.sparkSession, "neighbours").path("examples")
    rows.select("_row_id", *INPUTS, *by, "log_trip_duration").withColumn("_place", place).where(F.col("_place") <= k).drop("_place").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def predict_nearest(examples: DataFrame, recipe: Recipe, df: DataFrame, out: str = "prediction", k: int = 5,
                    weights: str = "uniform", p: int = 2) -> DataFrame:
    """Append the mean label of the ``k`` nearest ``examples`` to every row of ``df``.

    Rows with equal inputs have equal neighbours, so each combination of inputs is searched once.
    """
    inputs = F.array(*[F.col(c).cast("double") for c in INPUTS])
    keyed = df.withColumn("_inputs", inputs)
    queries = encode(keyed.dropDuplicates(["_inputs"]), recipe, 0, [F.col("_inputs").alias("qid")])
    train = encode(first_copies(examples, k), recipe, 0, ["_row_id", F.col("log_trip_duration").alias("label")])
    found = predict_from_neighbours(neighbours(queries, train, {0: recipe}, k, p), k, weights)
    return keyed.join(found.select(F.col("qid").alias("_inputs"), F.col("prediction").alias(out)), "_inputs",
                      "left").drop("_inputs")


def encode_contexts(rows: DataFrame, recipes: dict[int, Recipe], ctx_col: str, keep: list) -> DataFrame:
    """Encode rows for several contexts at once: a broadcast table of per-context scaling.

    ``ctx_col`` names an array column listing the contexts each row takes part
    in. Rows must be complete (clean training rows), so no fill is needed.
    """
    spark = rows.sparkSession
    params = spark.createDataFrame(
        [(c, *[float(x) for col in COORDINATES for x in r.scale[col]]) for c, r in recipes.items()],
        "ctx int, " + ", ".join(f"m{i} double, s{i} double" for i in range(4)))
    ex = rows.select(*keep, *COORDINATES, "passenger_count", "vendor_id", F.explode(ctx_col).alias("ctx"))
    # params holds one row per context.
    j = ex.join(F.broadcast(params), "ctx")
    return j.select("ctx", *[c for c in ex.columns if c not in COORDINATES + ["passenger_count", "vendor_id", "ctx"]],
                    *[((F.col(c) - F.col(f"m{i}")) / F.col(f"s{i}")).alias(f"u{i}") for i, c in enumerate(COORDINATES)],
                    F.col("passenger_count").alias("pc"), F.col("vendor_id").alias("vc"))


def predict_all(nb: DataFrame, ks: list[int]) -> DataFrame:
    """(ctx, qid, p_<k>_uniform, p_<k>_distance for every k) in one aggregate over the neighbours."""
    zero = F.col("dist") == 0
    aggs = []
    for k in ks:
        inside = F.col("rank") <= k
        aggs += [
            F.avg(F.when(inside, F.col("label"))).alias(f"u_{k}"),
            F.sum(F.when(inside & zero, 1)).alias(f"nz_{k}"),
            F.avg(F.when(inside & zero, F.col("label"))).alias(f"zm_{k}"),
            F.sum(F.when(inside & ~zero, F.col("label") / F.col("dist"))).alias(f"num_{k}"),
            F.sum(F.when(inside & ~zero, F.lit(1.0) / F.col("dist"))).alias(f"den_{k}"),
        ]
    g = nb.groupBy("ctx", "qid").agg(*aggs)
    cols = []
    for k in ks:
        cols += [F.col(f"u_{k}").alias(f"p_{k}_uniform"),
                 F.when(F.col(f"nz_{k}") > 0, F.col(f"zm_{k}")).otherwise(F.col(f"num_{k}") / F.col(f"den_{k}"))
                 .alias(f"p_{k}_distance")]
    return g.select("ctx", "qid", *cols)


def predict_from_neighbours(nb: DataFrame, k: int, weights: str) -> DataFrame:
    """(ctx, qid, prediction) from the first k ranked neighbours."""
    top = nb.where(F.col("rank") <= k)
    if weights == "uniform":
        return top.groupBy("ctx", "qid").agg(F.avg("label").alias("prediction"))
    zero = F.col("dist") == 0
    agg = top.groupBy("ctx", "qid").agg(
        F.sum(F.when(zero, 1)).alias("_nz"), F.avg(F.when(zero, F.col("label"))).alias("_zmean"),
        F.sum(F.when(~zero, F.col("label") / F.col("dist"))).alias("_num"),
        F.sum(F.when(~zero, F.lit(1.0) / F.col("dist"))).alias("_den"))
    return agg.select("ctx", "qid", F.when(F.col("_nz") > 0, F.col("_zmean")).otherwise(F.col("_num") / F.col("_den"))
                      .alias("prediction"))
