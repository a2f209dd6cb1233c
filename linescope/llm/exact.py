"""Exact duplicate documents by distributed radix partitioning of their bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linescope.llm.rows import without_marked
from linescope.session import stored

#: Bytes compared in the first split, and in the second; each later split takes SPLIT_GROWTH times more.
FIRST_SPLIT = 32
SECOND_SPLIT = 4096
SPLIT_GROWTH = 16


def normalised(text: Column) -> Column:
    """The text that counts for equality: runs of ASCII white space become one space, null is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which rows of `docs` have equal texts, and which of them stays.

    Returns `doc_id`, `keep_id` (the smallest doc_id of the equal texts), `group_size`,
    `kept` and `text_sha256` (of the normalised text), one row per input row.

    The texts are split like the digits of a most-significant-first radix sort: first by
    length and leading bytes, then by longer and longer stretches of the following bytes.
    Groups of one row leave at each split, groups whose texts have ended are equal, and only
    the rest carries its remaining bytes on. Equality is decided on the bytes alone; the
    digest is output. Each split counts its groups with map-side aggregation, so a text
    with very many copies is not gathered anywhere. The groups grow with the corpus, so they
    are never broadcast: the join deals rows by group at every size, and Spark cuts up the
    share of a large group.

    Null and empty texts are equal. Rows that repeat a doc_id give a row each and are kept or
    dropped together. Rows without a doc_id are always kept, and a group of only such rows
    has no keep_id. An empty table gives an empty result.
    """
    body = normalised(F.col("text"))
    rows = docs.select(F.col("doc_id").cast("long"), body.alias("body")).select("doc_id", F.sha2("body", 256).alias("text_sha256"), F.encode("body", "UTF-8").alias("body"))
    waiting = rows.withColumn("group", F.octet_length("body").cast("long"))
    equal = None
    width = FIRST_SPLIT
    while True:
        waiting = waiting.withColumn("digit", F.substring("body", 1, width))
        groups = waiting.groupBy("group", "digit").agg(F.count("*").alias("group_size"), F.min("doc_id").alias("keep_id")).where("group_size > 1")
        groups = stored(groups.withColumn("next", F.monotonically_increasing_id()), "byte-groups")
        split = stored(
            waiting.join(groups.hint("merge"), ["group", "digit"]).select(
                "doc_id", "text_sha256", F.col("next").alias("group"), "group_size", "keep_id", F.expr(f"substring(body, {width + 1})").alias("body")
            ),
            "byte-split",
        )
        ended = split.where(F.octet_length("body") == 0).select("doc_id", "text_sha256", "group_size", "keep_id")
        equal = ended if equal is None else equal.unionByName(ended)
        waiting = split.where(F.octet_length("body") > 0).select("doc_id", "text_sha256", "group", "body")
        if waiting.isEmpty():
            break
        width = SECOND_SPLIT if width == FIRST_SPLIT else width * SPLIT_GROWTH
    equal = equal.distinct().select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("sha"), "group_size", "keep_id")
    out = rows.drop("body").join(equal, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_sha256") == F.col("sha")), "left")
    keep = F.when(F.col("sha").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return out.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("doc_id").isNull() | (F.col("doc_id") == keep)).alias("kept"),
        "text_sha256",
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` with one row of each text, that of the smallest doc_id; its columns stay as they are.

    Rows are told apart by doc_id and text, so different texts under one doc_id are judged each,
    and of equal texts under one doc_id any one stays. Rows without a doc_id stay.
    """
    copies = exact_duplicates(docs).where("group_size > 1 AND doc_id IS NOT NULL").groupBy("doc_id", F.col("text_sha256").alias("digest"), "kept").count()
    return without_marked(docs, F.sha2(normalised(F.col("text")), 256), stored(copies, "copies"))
