"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 50_000


def shuffled(table: DataFrame) -> DataFrame:
    """``table`` marked for joins that deal out both sides.

    Spark would else send a table of up to some megabytes through the driver to
    every executor. Many such joins in turn fill the driver's memory as the
    tables grow.
    """
    return table.hint("merge")


def gathered(table: DataFrame) -> DataFrame:
    """A checkpointed ``table`` in no more partitions than its rows need.

    Every partition writes files of its own whenever the table is dealt out. For
    a small graph over many partitions they would take far more disk than its rows.
    """
    return table.coalesce(1 + table.count() // ROWS_PER_TASK)


def connected_components(links: DataFrame) -> DataFrame:
    """Each node of ``links`` (a long, b long) with the smallest node it can reach.

    Every round gives a node the smallest label among its own and its
    neighbours', then the label of that label, so that long chains shorten
    quickly. Each round is checkpointed. Returns node and component.
    """
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    both = gathered(both)
    parts = both.rdd.getNumPartitions()  # there are no more nodes than rows
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")).coalesce(parts).checkpoint()
    while True:
        near = both.join(shuffled(labels.select(F.col("node").alias("b"), "component")), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        step = labels.join(shuffled(near), "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("mid"))
        jump = labels.select(F.col("node").alias("mid"), F.col("component").alias("far"))
        new = step.join(shuffled(jump), "mid").select("node", "old", F.least("mid", "far").alias("component")).coalesce(parts).checkpoint()
        labels = new.select("node", "component")
        if new.where("old <> component").isEmpty():
            return labels


def extended_components(labels: DataFrame | None, links: DataFrame) -> DataFrame:
    """``labels`` (node, component) brought up to date with further links.

    Only the components that the links join are looked at again, so the graph
    stays small however many links were found before.
    """
    if labels is None:
        return connected_components(links)
    ends = links.join(shuffled(labels.toDF("a", "of_a")), "a", "left").join(shuffled(labels.toDF("b", "of_b")), "b", "left")
    between = ends.select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")).where("a <> b")
    moved = connected_components(between)
    known = labels.join(shuffled(moved.toDF("component", "to")), "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return gathered(known.unionAll(moved.join(shuffled(labels), "node", "left_anti")).checkpoint())
