"""Exact per-group order statistics without holding a group in one task.

``percentile``/``median`` keep every distinct value of a group in one buffer,
and a window over the group sorts it in one task; both break when one group
holds a large share of the rows. Here the k-th smallest value of each group
is found by radix selection over a non-negative 64-bit integer encoding of the
value, 16 bits at a time:

1. Count rows per (group, top bits) with a partial aggregate; a small window
   over those bucket counts finds the bucket that holds rank k and the rank
   left inside it.
2. Repeat on the next 16 bits, scanning only rows of the chosen buckets
   (matched through an equi-join against the small target table).
3. After the last level the bucket is one exact value.

Every step is an aggregate with map-side combine plus windows over at most
65,536 buckets per (group, target); no step materialises a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

_LEVELS = (32, 16, 0)  # bit shifts: top bits first, then two 16-bit digits
_DIGIT_MASK = 0xFFFF


def _digit(value: Column, shift: int) -> Column:
    if shift == _LEVELS[0]:
        return F.shiftright(value, shift)
    return F.shiftright(value, shift).bitwiseAND(F.lit(_DIGIT_MASK))


def kth_smallest(
    df: DataFrame,
    keys: list[str],
    value: str,
    targets: DataFrame,
) -> DataFrame:
    """Exact k-th smallest ``value`` (a non-negative bigint column) per group and target.

    ``targets`` holds the ``keys``, a ``target`` label and ``k`` (1-based rank,
    at most the group's row count). Returns ``keys``, ``target`` and ``value``.
    """
    values = df.select(*keys, F.col(value).cast("long").alias("__v"))
    # Prefix chosen so far per (group, target): bits above the current level.
    state = targets.select(*keys, "target", F.col("k").cast("long").alias("k"), F.lit(0).cast("long").alias("prefix"))
    for i, shift in enumerate(_LEVELS):
        if i == 0:
            side = state.select(*keys, "target")
            candidates = values.join(side, keys)
        else:
            higher = _LEVELS[i - 1]
            side = state.select(*keys, "target", F.col("prefix").alias("__p"))
            candidates = values.withColumn("__p", F.shiftright(F.col("__v"), higher)).join(
                side, [*keys, "__p"]
            )
        buckets = candidates.groupBy(*keys, "target", _digit(F.col("__v"), shift).alias("digit")).agg(
            F.count(F.lit(1)).alias("n")
        )
        w = Window.partitionBy(*keys, "target").orderBy("digit").rowsBetween(Window.unboundedPreceding, 0)
        running = buckets.withColumn("upto", F.sum("n").over(w)).join(state, [*keys, "target"])
        chosen = running.where((F.col("upto") >= F.col("k")) & (F.col("upto") - F.col("n") < F.col("k")))
        base = F.col("prefix") if i == 0 else F.shiftleft(F.col("prefix"), 16)
        # The per-(group, target) state is tiny; checkpointing it keeps the
        # next level's plan from recomputing every earlier level.
        state = chosen.select(
            *keys,
            "target",
            (F.col("k") - (F.col("upto") - F.col("n"))).alias("k"),
            (base + F.col("digit")).alias("prefix"),
        ).checkpoint()
    return state.select(*keys, "target", F.col("prefix").alias("value"))


def exact_median(df: DataFrame, keys: list[str], value: str, counts: DataFrame) -> DataFrame:
    """Exact median of a non-negative bigint ``value`` per group, as a double.

    ``counts`` holds ``keys`` and ``n``, the group's row count. With an even
    count the median is the mean of the two middle values.
    """
    lower = counts.select(*keys, F.lit("lo").alias("target"), F.floor((F.col("n") + 1) / 2).cast("long").alias("k"))
    upper = counts.select(*keys, F.lit("hi").alias("target"), (F.floor(F.col("n") / 2) + 1).cast("long").alias("k"))
    picked = kth_smallest(df, keys, value, lower.unionByName(upper))
    return picked.groupBy(*keys).agg(F.avg(F.col("value").cast("double")).alias("median"))
