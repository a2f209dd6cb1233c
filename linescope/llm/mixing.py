"""Mixing document sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linescope.session import stored

#: Decides between documents of equal hash or finish time; rows that are equal in all of these are copies.
ORDER = ("place", "doc_id", "content")
#: Rows that one bucket of a running total holds on average.
BUCKET_ROWS = 4096


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """A weight for every source: `cycle` repeated over the sources by code point, null last."""
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # one row per source
    weights = F.array(*(F.lit(float(w)) for w in cycle))
    return docs.select(F.col("source").cast("string")).distinct().select("source", weights[(order - 1) % len(cycle)].alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: int = 3) -> DataFrame:
    """The words each source should give, so that together they give all words there are.

    Sources share by weight. None gives more than `max_repeats` times its own size; what it
    cannot give is shared again by weight among the others. `sizes` has `source` and `size`
    per document. Returns `source`, `weight`, `source_size`, `target`; sources without a
    positive weight get target 0.
    """
    known = weights.select(F.col("source").alias("named"), F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.join(known, F.col("source").eqNullSafe(F.col("named")), "left").select("source", F.coalesce("weight", F.lit(0.0)).alias("weight"), "source_size")
    # One row per source from here. Sources fill up in order of cap / weight; the level is the
    # share per unit of weight at which the sources that are not full take up the rest.
    cap = F.col("source_size") * float(max_repeats)
    full_at = F.when(F.col("weight") > 0, cap / F.col("weight"))
    order = Window.orderBy(F.col("full_at").asc_nulls_last(), F.col("source").asc_nulls_last())
    before, on = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    return (
        totals.withColumn("full_at", full_at)
        .withColumn("rest", F.sum("source_size").over(every) - F.coalesce(F.sum(F.when(F.col("weight") > 0, cap)).over(before), F.lit(0.0)))
        .withColumn("level", F.col("rest") / F.nullif(F.sum("weight").over(on), F.lit(0.0)))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(every))
        .select("source", "weight", "source_size", F.least(cap, F.coalesce(F.col("level") * F.col("weight"), F.when(F.col("weight") > 0, cap).otherwise(0.0))).alias("target"))
    )


def _queued_before(sizes: DataFrame, buckets: int) -> DataFrame:
    """`sizes` with the words that the source queues before each document.

    The queue follows `place`, a hash. Sums of whole hash buckets come first, so a window
    only spans one bucket of one source, however large the source is.
    """
    hashed = sizes.withColumn("bucket", F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * buckets))
    ahead = F.sum("words").over(Window.partitionBy("named").orderBy("of").rowsBetween(Window.unboundedPreceding, -1))
    offsets = hashed.groupBy(F.col("source").alias("named"), F.col("bucket").alias("of")).agg(F.sum("size").alias("words")).select("named", "of", F.coalesce(ahead, F.lit(0)).alias("offset"))
    inside = F.sum("size").over(Window.partitionBy("source", "bucket").orderBy(*ORDER, "row").rowsBetween(Window.unboundedPreceding, -1))
    rows = hashed.withColumn("inside", F.coalesce(inside, F.lit(0)))
    rows = rows.join(offsets, F.col("source").eqNullSafe(F.col("named")) & (F.col("bucket") == F.col("of")))
    return rows.select("row", "source", "size", *ORDER, (F.col("offset") + F.col("inside")).alias("queued"))


def _served(queue: DataFrame, total: int, level: float, buckets: int) -> DataFrame:
    """The rows of `queue` that come first by `finish` and together have at most `total` words.

    Finish times fall into slots of equal length, and of growing length far behind the level
    that the sources reach together. Slots before the cut are taken whole and
    those behind it dropped whole; only the slot of the cut is put in order.
    """
    share = F.col("finish") / level
    slotted = queue.withColumn("slot", F.floor(F.when(share < 2, share).otherwise(1 + F.log2(share)) * buckets))
    upto = F.sum("words").over(Window.orderBy("of"))  # one row per slot
    slots = slotted.groupBy(F.col("slot").alias("of")).agg(F.sum("size").alias("words")).select("of", upto.alias("upto"), (upto - F.col("words")).alias("before"))
    near = slotted.join(slots.where(F.col("before") <= total), F.col("slot") == F.col("of"))
    inside = F.sum("size").over(Window.partitionBy("slot").orderBy("finish", "source", *ORDER, "turn", "row").rowsBetween(Window.unboundedPreceding, 0))
    whole = near.where(F.col("upto") <= total).select("row")
    cut = near.where(F.col("upto") > total).withColumn("inside", inside).where(F.col("before") + F.col("inside") <= total).select("row")
    return whole.unionByName(cut)


def mix_sources(docs: DataFrame, weights: DataFrame, max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """How often a mix of `docs` takes each document, so that sources reach their weights.

    `docs` has `doc_id`, `text`, `source`; `weights` has `source` and `weight`. The mix is as
    large as all documents together. Returns `doc_id`, `source`, `size` (words),
    `source_size`, `target` (words, of the source), `copies` and `taken` (words).

    Weighted fair queueing: each source queues its documents in hashed order, up to
    `max_repeats` times over. A queued document finishes at the words its source has queued
    up to it, divided by the source's weight. All are served in order of finish until the
    total size is reached. The order depends on the documents and `seed` only, so reruns agree.

    Null texts have size 0, null is a source of its own, and rows that repeat a doc_id count
    separately. An empty table gives an empty result.
    """
    size = word_count(F.col("text"))
    place, content = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")), F.xxhash64(F.lit(seed), F.col("text").cast("string"))
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size"), place.alias("place"), content.alias("content"))
    sizes = stored(narrow.withColumn("row", F.monotonically_increasing_id()), "document-sizes")
    targets = stored(source_targets(sizes, weights, max_repeats), "source-targets")
    count, total = sizes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    level = targets.where("weight > 0").agg(F.max(F.col("target") / F.col("weight"))).first()[0] or 1.0
    buckets = count // BUCKET_ROWS + 1
    named = targets.where("weight > 0").withColumnRenamed("source", "named")
    queue = _queued_before(sizes, buckets).join(named, F.col("source").eqNullSafe(F.col("named"))).withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
    queue = queue.withColumn("finish", (F.col("turn") * F.col("source_size") + F.col("queued") + F.col("size")) / F.col("weight"))
    copies = _served(queue.select("row", "source", "size", *ORDER, "turn", "finish"), total, level, buckets).groupBy("row").agg(F.count("*").cast("int").alias("takes"))
    copied = F.coalesce("takes", F.lit(0))
    named = targets.select(F.col("source").alias("named"), "source_size", "target")
    return (
        sizes.join(copies, "row", "left")
        .join(named, F.col("source").eqNullSafe(F.col("named")))
        .select("doc_id", "source", "size", "source_size", "target", copied.alias("copies"), (F.col("size") * copied).alias("taken"))
    )


def mixed_documents(docs: DataFrame, weights: DataFrame, max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """`docs` as `mix_sources` takes them: a row for every copy, none for documents left out.

    Rows that repeat a doc_id are copied as often as the one of them taken most.
    """
    plan = mix_sources(docs, weights, max_repeats, seed).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("mixed_copies")).where("mixed_copies > 0")
    packed = docs.select(F.struct("*").alias("document"))
    joined = packed.join(plan, F.col("document.doc_id").eqNullSafe(F.col("mixed_id")))
    return joined.select(F.inline(F.array_repeat("document", F.col("mixed_copies"))))
