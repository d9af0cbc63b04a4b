"""Exact and approximate order statistics, and dense row numbering.

Exact quantiles take two passes. Sketches bracket each wanted rank between two values; then
every value outside the brackets gives way to the bound below it, so that a map-side
combined count leaves few values to sort, whatever the size of the input. The ``approx_*``
functions return what the sketches say, in one pass.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quantile_name(p: float) -> str:
    return "q_" + repr(float(p)).replace(".", "_").replace("-", "m")


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    names: Sequence[str] | None = None,
    accuracy: int = 20000,
) -> DataFrame:
    """Linear-interpolation quantiles of ``value_col`` per group, exact.

    q(p) interpolates the sorted present values at position p * (n - 1),
    counting from 0 (numpy's and DuckDB's ``quantile_cont`` rule). Nulls and
    NaN are not values. Returns one row per group with ``n`` and one column per
    probability (named by ``names`` or ``quantile_name``).

    A sketch ranks values to within n / accuracy; in groups of up to ``accuracy`` values, where this is less than
    one rank, the bracket is the whole group. Groups have to be few, such as columns
    or codes: their brackets are broadcast.
    """
    g = list(group_cols)
    base = df.select(*g, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    sketch = base.groupBy(*g).agg(F.percentile_approx("_v", bracket_ranks(probs, accuracy), accuracy).alias("_e"), F.count("*").alias("_n"))
    keyed = _join_null_safe(base, sketch, g)
    counts = keyed.select(*g, *outside_merged(F.col("_v"), [F.col("_e")[i] for i in range(2 * len(probs))], F.col("_n") <= accuracy))
    return ranked_quantiles(counts.withColumn("_c", F.lit(1)), probs, g, names)


def bracket_ranks(probs: Sequence[float], accuracy: int) -> list[float]:
    """For each probability two around it, so far apart that sketched quantiles enclose the exact one."""
    margin = 3.0 / accuracy
    return [edge for p in probs for edge in (max(0.0, p - margin), min(1.0, p + margin))]


def outside_merged(value: Column, edges: Sequence[Column], whole: Column) -> tuple[Column, Column]:
    """``_v`` and ``_out``: values inside a bracket as they are; others as the bound below them, marked as outside.

    edges: lower and upper bounds in turn; whole: whether every value counts as inside. The order
    of values, and so the rank of those inside, stays.
    """
    inside = functools.reduce(operator.or_, [whole] + [(value >= low) & (value <= high) for low, high in zip(edges[::2], edges[1::2])])
    below = F.greatest(F.lit(float("-inf")), *[F.when(edge <= value, edge) for edge in edges])
    return F.when(inside, value).otherwise(below).alias("_v"), (~inside).alias("_out")


def ranked_quantiles(values: DataFrame, probs: Sequence[float], group_cols: Sequence[str] = (), names: Sequence[str] | None = None) -> DataFrame:
    """Quantiles per group of values as outside_merged() gives them, each of which counts ``_c`` times.

    A quantile that isn't inside a bracket is an error, never a wrong value.
    """
    names = list(names) if names else [quantile_name(p) for p in probs]
    g = list(group_cols)
    counts = values.groupBy(*g, "_v", "_out").agg(F.sum("_c").alias("_c"))
    group = Window.partitionBy(*g)
    ranked = counts.withColumn("_n", F.sum("_c").over(group)).withColumn(
        "_cum", F.sum("_c").over(group.orderBy("_v", "_out").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    at = F.struct("_v", "_out")
    aggs, out = [F.max("_n").alias("n")], []
    for i, (p, name) in enumerate(zip(probs, names)):
        place = F.lit(float(p)) * (F.col("_n") - 1)
        aggs += [F.min(F.when(F.col("_cum") > F.floor(place), at)).alias(f"_lo{i}"),
                 F.min(F.when(F.col("_cum") > F.ceil(place), at)).alias(f"_hi{i}"),
                 F.max(place - F.floor(place)).alias(f"_t{i}")]
        low, high = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out.append(F.when(low["_out"] | high["_out"], F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double"))
                   .otherwise(low["_v"] + F.col(f"_t{i}") * (high["_v"] - low["_v"])).alias(name))
    return ranked.groupBy(*g).agg(*aggs).select(*g, "n", *out)


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join with a few rows on keys where null equals null; without keys, with the one row there is."""
    renamed = F.broadcast(right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys]))
    if not keys:
        return left.crossJoin(renamed)
    same = functools.reduce(operator.and_, [F.col(k).eqNullSafe(F.col(f"_rk_{k}")) for k in keys])
    return left.join(renamed, same).drop(*[f"_rk_{k}" for k in keys])


def exact_quantile_values(df: DataFrame, value_col: str, probs: Sequence[float]) -> tuple[int, list[float | None]]:
    """Global exact quantiles returned to the driver as plain numbers (one row)."""
    row = exact_quantiles(df, value_col, probs, names=[f"q{i}" for i in range(len(probs))]).first()
    if row is None:
        return 0, [None] * len(probs)
    return int(row["n"]), [row[f"q{i}"] for i in range(len(probs))]


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    names: Sequence[str] | None = None,
    relative_error: float = 1e-4,
) -> DataFrame:
    """Quantiles by ``percentile_approx``; rank error at most relative_error * n.

    Each result is a present value of the column. The sketch merges map-side,
    so the work is one partial aggregate per task and a bounded final merge.
    """
    names = list(names) if names else [quantile_name(p) for p in probs]
    accuracy = int(max(1.0, round(1.0 / relative_error)))
    v = F.col(value_col).cast("double")
    q = F.percentile_approx(F.when(~F.isnan(v), v), [float(p) for p in probs], accuracy)
    out = df.groupBy(*group_cols).agg(q.alias("_q"), F.count(F.when(~F.isnan(v), v)).alias("n"))
    return out.select(*group_cols, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def dense_index(
    df: DataFrame,
    major: Sequence[str],
    minor: str,
    out: str = "_row_id",
    block_rows: int = 1 << 17,
    base: int | Column = 0,
) -> DataFrame:
    """Number rows 0, 1, 2, ... in (major..., minor) order without a global sort.

    Rows are cut into blocks of ``block_rows`` consecutive ``minor`` values
    within each major key. Block sizes come from a map-side combined count,
    their offsets from a running sum over the small block table, and the
    position inside a block from a window over that block alone; so no task
    ever holds more than one block, however skewed a major key is. Ties in
    (major, minor) are numbered in arbitrary order, which is only safe when
    tied rows are interchangeable copies. The numbering is deterministic
    otherwise and so survives task retries.
    """
    blk = F.floor(F.col(minor) / F.lit(int(block_rows))).alias("_blk")
    keyed = df.withColumn("_blk", blk)
    keys = list(major) + ["_blk"]
    sizes = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_bsize"))
    order = [F.col(k) for k in keys]
    offsets = sizes.withColumn(
        "_boff",
        F.coalesce(F.sum("_bsize").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_bsize")
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(minor))) - 1
    base_col = base if isinstance(base, Column) else F.lit(int(base))
    return (
        keyed.withColumn("_rn", within)
        .join(offsets, keys, "inner")
        .withColumn(out, (base_col + F.col("_boff") + F.col("_rn")).cast("bigint"))
        .drop("_blk", "_rn", "_boff")
    )
