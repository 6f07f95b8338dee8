"""Exact duplicates by an extendible-hash index that is kept in shared files.

Each distinct text has one entry in the index: the hash of its normalised form,
its place in the chain of texts with the same hash, the number of its copies
and the largest id among them. The leading bits of a hash lead through a
directory to a bucket. While a bucket is overfull it is split, which doubles the
directory where its bits don't suffice. A bucket is a range of hashes: one task
owns it, writes it, and finds the entries of the documents that fall into it.

Copies are merged before anything is shuffled, by comparing whole texts, so a
text with very many copies costs no more than any other.
"""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zipmarts.session import fresh_work_dir

# Bits of the hash that the directory may use at most: its size has a fixed bound.
DEEPEST = 16
# A text with at least one in so many of all rows is looked up without a shuffle. There are at most so many.
COMMON = 1000

# Characters beyond ASCII that have a lower-case form are all among these. Those too new for the
# regular expressions to know may have one too.
_OTHER_CAPITALS = r"[[^\x00-\x7F]&&[\p{Lu}\p{Lt}\p{Nl}\p{So}\p{Cn}]]"


def lower_ascii(text: Column) -> Column:
    """A-Z as a-z, all else unchanged. The plain function is faster where it gives the same."""
    exact = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(text.rlike(_OTHER_CAPITALS), exact).otherwise(F.lower(text))


def split_buckets(counts: dict[int, int], capacity: int) -> list[int]:
    """The directory: a bucket for each value of the leading bits of a hash.

    ``counts`` has the number of entries for each value of the leading DEEPEST
    bits. The directory starts with one bucket. One with more than ``capacity``
    entries is split in two by its next bit, and the directory doubles when it
    has no such bit yet. Buckets are numbered in the order of their hashes.
    """
    sizes = np.zeros((1 << DEEPEST) + 1, np.int64)
    for value, n in counts.items():
        sizes[value + 1] = n
    before = np.cumsum(sizes)
    depth, buckets, left = 0, [], [(0, 0)]
    while left:
        bits, used = left.pop()
        first, last = bits << (DEEPEST - used), (bits + 1) << (DEEPEST - used)
        if before[last] - before[first] > capacity and used < DEEPEST:
            left += [(2 * bits + 1, used + 1), (2 * bits, used + 1)]
        else:
            buckets.append(used)
            depth = max(depth, used)
    return [number for number, used in enumerate(buckets) for _ in range(1 << (depth - used))]


def _leading(bits: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")


def _hashed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rows = docs.select(docs[id_col].alias("id"), lower_ascii(F.coalesce(docs[text_col], F.lit(""))).alias("text"))
    return rows.select("id", "text", F.xxhash64("text").alias("hash"))


def build_index(docs: DataFrame, path: str, capacity: int = 5000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the index of all texts below the new folder ``path`` and return it.

    Columns: bucket, hash, link (place in the chain of texts with this hash),
    text_sha256, keep_id (the largest id, NULLs aside) and group_size. ``capacity``
    is the number of entries above which a bucket is split.
    """
    spark = docs.sparkSession
    # Grouping compares whole texts and merges the copies within a task before it sends any.
    copies = _hashed(docs, id_col, text_col).groupBy("hash", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    copies.select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size").write.parquet(f"{path}/entries")
    entries = spark.read.parquet(f"{path}/entries")
    counts = entries.groupBy(_leading(DEEPEST).alias("value")).count().collect()  # at most 2^DEEPEST rows
    buckets = split_buckets({r["value"]: r["count"] for r in counts}, capacity)
    found = spark.createDataFrame(list(enumerate(buckets)), "value long, bucket int")
    placed = entries.withColumn("value", _leading(len(buckets).bit_length() - 1)).join(F.broadcast(found), "value").drop("value")
    chain = Window.partitionBy("bucket", "hash").orderBy("text_sha256")
    owned = placed.repartitionByRange("bucket").withColumn("link", F.row_number().over(chain))
    owned.select("bucket", "hash", "link", "text_sha256", "keep_id", "group_size").write.parquet(f"{path}/index")
    return spark.read.parquet(f"{path}/index")


def look_up(docs: DataFrame, index: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id with keep_id, group_size, kept and text_sha256 from the index of its table.

    The few texts that hold a large share of all rows are found without a
    shuffle; in the join with all other entries their rows are spread by id.
    """
    rows = _hashed(docs, id_col, text_col).select("id", "hash", F.sha2("text", 256).alias("text_sha256"))
    entries = index.select("hash", "text_sha256", F.struct("keep_id", "group_size").alias("entry"))
    total = index.agg(F.sum("group_size")).first()[0] or 0
    common = entries.where(F.col("entry.group_size") * COMMON >= total).withColumnRenamed("entry", "common")
    rows = rows.join(F.broadcast(common), ["hash", "text_sha256"], "left")
    rows = rows.withColumn("hash", F.when(F.col("common").isNotNull(), F.xxhash64("id")).otherwise(F.col("hash")))
    found = rows.join(entries, ["hash", "text_sha256"], "left").withColumn("entry", F.coalesce("common", "entry"))
    return found.select(
        F.col("id").alias(id_col),
        "entry.keep_id",
        "entry.group_size",
        F.col("id").eqNullSafe(F.col("entry.keep_id")).alias("kept"),
        "text_sha256",
    )


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the rows whose texts are equal but for the case of A-Z; the one with the largest id stays.

    Returns a row for each row of ``docs``: its id, keep_id, group_size, kept and
    text_sha256, the digest of the normalised text. A NULL text counts as
    empty. Rows that repeat the largest id of their group are all kept, as are
    all rows of a group that has no ids.
    """
    index = build_index(docs, fresh_work_dir(docs.sparkSession, "exact-copies"), id_col=id_col, text_col=text_col)
    return look_up(docs, index, id_col, text_col)
