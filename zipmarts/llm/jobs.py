"""The operators of this package applied to whole tables.

Each job takes a session and the folder that holds the tables as
``<name>.parquet``. Vocabulary files come from the folder TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipmarts.llm import (
    byte_bpe,
    edit_fingerprints,
    exact_copies,
    fill_in_middle,
    language,
    licenses,
    near_duplicates,
    neighbour_graph,
    packing,
    token_sections,
    toxicity,
    url_filter,
    vector_codes,
)
from zipmarts.llm.chunks import tokenizer_file

URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int) -> Column:
    """Number of the fold of a document, from its id alone."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)), F.lit(-1))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    docs = _table(spark, folder, "documents")
    model = language.fit(docs.where(_fold(4) != 2))
    return language.identify(docs, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "spans")


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each line of every document."""
    return token_sections.section_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return byte_bpe.round_trip_digests(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in every document."""
    return licenses.scan(_table(spark, folder, "documents"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of each vector whose id is divisible by 20."""
    return neighbour_graph.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of four of five folds."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit(docs, _table(spark, folder, "labels").where(_fold(5) != 0))
    return toxicity.score(docs, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def edit_fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, compared with that of an edited form and of the next document."""
    return edit_fingerprints.compare_with_edited(_table(spark, folder, "documents"))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document rearranged for filling in the middle, and of the text restored from that."""
    made = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256"),
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector, with its own error and that of all vectors with its label."""
    vectors = _table(spark, folder, "embeddings")
    books = vector_codes.fit(vectors)
    coded = vector_codes.encode(vectors, books, keep=("label",)).checkpoint()
    of_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256")
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its exact copies."""
    return exact_copies.exact_copies(_table(spark, folder, "documents"))
