"""Leaving out rows of a document table by id and content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_hash() -> Column:
    """A hash of the column `text`, null as empty, that tells apart the rows of one doc_id."""
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


def without_marked(docs: DataFrame, content: Column, marks: DataFrame) -> DataFrame:
    """`docs` without the rows that `marks` leaves out; its columns stay as they are.

    `marks` has `doc_id`, `digest` (compared with `content`), `kept` and `count`, once for each
    pair of the first two. Rows that are not kept go; of several kept rows that are equal in both, any
    one stays. Rows without a mark stay, and so do all without a doc_id.
    """
    packed = docs.select(F.struct("*").alias("document"), content.alias("content"))
    same = (F.col("document.doc_id") == F.col("doc_id")) & (F.col("content") == F.col("digest"))
    single = packed.join(marks.where("NOT kept OR count > 1"), same, "left_anti")
    copies = marks.where("kept AND count > 1")
    if copies.isEmpty():
        return single.select("document.*")
    repeated = packed.join(copies, same, "left_semi")
    first = repeated.groupBy(F.col("document.doc_id"), "content").agg(F.first("document").alias("document"))
    return single.select("document.*").unionByName(first.select("document.*"))
