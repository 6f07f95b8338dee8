"""Exact top-k rows per group without sorting a whole group in one task.

A window over a group sorts the group in one task. Here rows are first
spread over ``buckets`` sub-groups by a hash of a column that is unique
within the group; the top k of each sub-group is taken (each window sees
about 1/buckets of the group), and the top k of the group is then taken from
those at most ``buckets * k`` candidates. Every member of the group's top k
is in its own sub-group's top k, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    k: int,
    spread: str,
    buckets: int = 64,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group of ``keys`` by ``order``, with a 1-based rank.

    ``spread`` names a column unique within a group (it decides the
    sub-group), and ``order`` must make the order total within a group.
    """
    sub = F.pmod(F.xxhash64(F.col(spread)), F.lit(buckets))
    local = Window.partitionBy(*keys, sub.alias("__sub")).orderBy(*order)
    candidates = df.withColumn("__sub", sub).withColumn("__r", F.row_number().over(local)).where(F.col("__r") <= k)
    final = Window.partitionBy(*keys).orderBy(*order)
    return (
        candidates.drop("__sub", "__r")
        .withColumn(rank_name, F.row_number().over(final))
        .where(F.col(rank_name) <= k)
    )
