"""Keyed-table maintenance: latest row per key, incremental filter and upsert.

The latest row per key is taken with one aggregate of ``max(struct(order...,
row...))`` instead of a window. The aggregate runs in two phases with a
map-side partial step, so a key holding a large share of all rows is reduced
on every map task before the shuffle rather than landing whole in one task.
Struct comparison orders NULL fields lowest, which gives "NULL lowest" for
free.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "__row"
_RANK = "__rank"
_UNKEYED = "__unkeyed"  # tells rows with a NULL key apart
_SOURCE = "__source"


def _order_expr(order_by: list[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def latest_per_key(df: DataFrame, key: str | list[str], order_by: list[Column | str]) -> DataFrame:
    """One row per non-NULL key: the row greatest by ``order_by``, NULLs lowest.

    Rows still tied on ``order_by`` are broken by the remaining columns, which
    keeps the choice deterministic. Rows with a NULL key never match each other
    and are all kept.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    ranked = df.select(
        *keys,
        F.when(null_key, F.monotonically_increasing_id()).alias(_UNKEYED),
        F.struct(
            F.struct(*[o.alias(f"o{i}") for i, o in enumerate(_order_expr(order_by))]).alias(_RANK),
            F.struct(*others).alias(_ROW),
        ).alias("__pick"),
    )
    picked = ranked.groupBy(*keys, _UNKEYED).agg(F.max("__pick").alias("__pick"))
    return picked.select(*keys, *[F.col(f"__pick.{_ROW}.{c}").alias(c) for c in others]).select(*df.columns)


def newer_than(
    source: DataFrame,
    year_column: Column,
    target_max: int | None,
    inclusive: bool = False,
) -> DataFrame:
    """Rows of ``source`` whose year is above the target's highest year.

    ``target_max`` None (missing or empty target) means a first build: every
    row is read. Rows whose year does not parse are dropped otherwise. The
    comparison is on the partition column, so Parquet partition pruning
    applies when the source is a partitioned snapshot store.
    """
    if target_max is None:
        return source
    cond = year_column >= F.lit(target_max) if inclusive else year_column > F.lit(target_max)
    return source.where(cond)


def target_high_water(target: DataFrame | None, column: str = "extract_date") -> int | None:
    """The greatest ``column`` of a target table, None when missing or empty.

    This is a one-row aggregate; only a scalar reaches the driver.
    """
    if target is None:
        return None
    row = target.agg(F.max(column).alias("m")).first()
    return None if row is None else row["m"]


def upsert(
    target: DataFrame | None,
    delta: DataFrame,
    key: str | list[str],
    order_by: list[Column | str],
    delta_wins: bool = False,
) -> DataFrame:
    """Merge ``delta`` into ``target`` by key; nothing is ever deleted.

    By default the row greatest by ``order_by`` wins across target and delta,
    so an older version never replaces a newer one and the merge does not
    depend on arrival order. With ``delta_wins`` every target row whose key
    occurs in the delta is replaced by the delta's greatest row, as a
    SQL ``MERGE`` on the key does; ``order_by`` then only ranks rows within the delta.

    Both sides go through one keyed aggregate (a single shuffle), which makes
    the merge idempotent: applying the same delta twice gives the same table.
    A missing target is a first build.
    """
    order = _order_expr(order_by)
    if target is None:
        return latest_per_key(delta, key, order)
    delta = delta.select(*target.columns)
    if delta_wins:
        both = target.withColumn(_SOURCE, F.lit(0)).unionByName(delta.withColumn(_SOURCE, F.lit(1)))
        merged = latest_per_key(both, key, [F.col(_SOURCE), *order])
    else:
        merged = latest_per_key(target.unionByName(delta), key, order)
    return merged.select(*target.columns)
