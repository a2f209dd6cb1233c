"""The corpus operators as named queries over a folder of tables.

Each function takes the session and the folder that holds `documents`, `pages`, `labels` and
`embeddings`, applies one operator to its whole table and returns its result. Digests
stand in for long outputs so that results are easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linescope.llm import chunks, clusters, exact, main_text, mixing, neighbours, personal_data, pieces, quality, simhash, suffixes, token_counts


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, by 64-bit SimHash within two bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def keep_dissimilar(docs: DataFrame) -> DataFrame:
    """`docs` with one document of each SimHash component, the one of smallest doc_id."""
    return simhash.without_near_duplicates(docs, shingle_words=3, max_bits=2)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays and how many copies there are."""
    return exact.exact_duplicates(_table(spark, folder, "documents"))


def keep_distinct(docs: DataFrame) -> DataFrame:
    """`docs` with one document of each exact text."""
    return exact.without_exact_duplicates(docs)


def _good_labels(labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that are good training text, with the evidence for it.

    Junk and toxic documents are left out. The source is the site, and its language the section.
    """
    labels = _good_labels(_table(spark, folder, "labels"))
    scores = quality.score_quality(_table(spark, folder, "documents"), labels, F.col("source"), F.col("lang"))
    return scores.where("kept").drop("kept")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` without junk and toxic documents."""
    return quality.good_documents(docs, _good_labels(labels), F.col("source"), F.col("lang"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of all sources at weights 5, 2, 1 takes each document."""
    docs = _table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.cycled_weights(docs, (5.0, 2.0, 1.0)), max_repeats=3)


def mixed(docs: DataFrame) -> DataFrame:
    """`docs` mixed at the same weights: a row for every copy that the mix takes."""
    return mixing.mixed_documents(docs, mixing.cycled_weights(docs, (5.0, 2.0, 1.0)), max_repeats=3)


def piece_model(path: str | None = None) -> bytes:
    """The content of a SentencePiece model file, by default the BPE model in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded(docs: DataFrame) -> DataFrame:
    """`doc_id` and token `ids` of every row of `docs`."""
    return pieces.encode_pieces(docs, piece_model())


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    coded = pieces.decode_pieces(encoded(_table(spark, folder, "documents")), piece_model())
    ids = F.translate(F.col("ids").cast("string"), "[] ", "")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document consists of 50-byte strings of earlier ones, and a digest of the rest."""
    kept = suffixes.without_repeated_strings(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a digest of the rest."""
    kept = chunks.without_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), "vec_id % 20 = 0", count=20)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector after ten rounds with eight centroids, and a digest of its centroid."""
    found = clusters.cluster_vectors(_table(spark, folder, "embeddings"), clusters=8, rounds=10)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The size and token count of every document, and whether it is longer than a context of 4096 tokens."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), piece_model())
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document: counts and a digest of fixed patterns, and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, personal_data.KINDS), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
