"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linescope.llm.blocks import row_blocks, utf8_list
from linescope.llm.components import connected_components
from linescope.llm.rows import text_hash, without_marked
from linescope.session import stored

BITS = 64
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of a UTF-8 text.

    A-Z count as a-z. Words are split at ASCII white space; every run of `shingle_words`
    words counts, repeats included. A shorter text is one shingle, one without words gives 0.
    A bit is set when more than half of the shingle hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """`doc_id`, signed long `fingerprint` and text hash `digest` of every row of `docs`; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "text"):
                values = [fingerprint(t, shingle_words) for t in utf8_list(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values, pa.int64()), part.column("digest")], ["doc_id", "fingerprint", "digest"])

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), text_hash().alias("digest"))
    return narrow.mapInArrow(run, "doc_id long, fingerprint long, digest long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """The ring: offset and width of its 2 * max_bits + 1 segments."""
    count = 2 * max_bits + 1
    edges = [round(BITS * i / count) for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def _chain_mask(start: int, length: int, max_bits: int) -> int:
    """The bits of `length` consecutive ring segments from `start`, as a signed long."""
    ring = _segments(max_bits)
    mask = sum(((1 << width) - 1) << offset for offset, width in (ring[(start + i) % len(ring)] for i in range(length)))
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _within_budgets(difference: Column, start: Column, max_bits: int) -> Column:
    """Whether the chain from `start` keeps every proportional budget, up to the whole ring.

    A chain of n of the m segments may differ in at most n * max_bits / m bits.
    """
    count = 2 * max_bits + 1
    checks = F.lit(True)
    for length in range(2, count + 1):
        masks = F.array(*(F.lit(_chain_mask(s, length, max_bits)) for s in range(count)))
        checks = checks & (F.bit_count(difference.bitwiseAND(masks[start])) <= length * max_bits // count)
    return checks


def near_links(prints: DataFrame, max_bits: int = 2, bucket_rows: int = 512) -> DataFrame:
    """Links that connect all fingerprints at `max_bits` or fewer differing bits.

    `prints` has distinct long `fingerprint`s. Returns long columns `a`, `b`; every link holds
    the distance, and fingerprints within it are linked directly or through others.

    The 64 bits form a ring of m = 2 * max_bits + 1 segments. If two fingerprints are close,
    some chain of segments stays within its proportional budget at every length, so its first
    two segments are equal (budget 0). Those two segments are the join key; the longer
    budgets then prune candidates, and the last one is the full Hamming check.

    A key shared by more than `bucket_rows` fingerprints would give quadratic candidates.
    There the fingerprints are linked through shared variants instead: two lie within
    max_bits exactly when flipping half of that many bits in each can make them equal.
    This is exact too, and its rows grow only with the number of fingerprints.
    """
    starts = range(2 * max_bits + 1)
    keyed = prints.select(
        "fingerprint",
        F.explode(F.array(*(F.struct(F.lit(s).alias("start"), F.col("fingerprint").bitwiseAND(F.lit(_chain_mask(s, 2, max_bits))).alias("key")) for s in starts))).alias("c"),
    ).select("fingerprint", "c.start", "c.key")
    sizes = keyed.groupBy("start", "key").count().where("count > 1")
    shared = stored(keyed.join(sizes, ["start", "key"]), "ring-buckets")
    usual = shared.where(F.col("count") <= bucket_rows).drop("count")
    other = usual.withColumnRenamed("fingerprint", "other")
    difference = F.col("fingerprint").bitwiseXOR(F.col("other"))
    pairs = (
        usual.join(other, ["start", "key"])
        .where((F.col("fingerprint") < F.col("other")) & _within_budgets(difference, F.col("start"), max_bits))
        .select(F.col("fingerprint").alias("a"), F.col("other").alias("b"))
    )
    crowded = shared.where(F.col("count") > bucket_rows).select("fingerprint").distinct()
    return pairs.unionByName(_variant_links(crowded, max_bits))


def _variant_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Exact links within `max_bits` through shared variants, for crowded regions.

    With an odd distance one side flips a bit more than the other, so a variant only links
    when one of its fingerprints is near enough to be the side that flips less.
    """
    more, less = (max_bits + 1) // 2, max_bits // 2
    variants = prints.select("fingerprint", F.col("fingerprint").alias("variant"))
    for _ in range(more):
        flips = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), b) for b in range(BITS)))
        variants = variants.select("fingerprint", "variant", F.explode(flips).alias("flip")).select("fingerprint", F.col("variant").bitwiseXOR(F.col("flip")).alias("variant"))
    flipped = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("variant")))
    # At most all fingerprints within `more` bits of one variant: 65 when max_bits is 2.
    return (
        variants.groupBy("variant")
        .agg(F.min(F.struct(flipped.alias("flips"), "fingerprint")).alias("hub"), F.collect_set("fingerprint").alias("near"))
        .where((F.col("hub.flips") <= less) & (F.size("near") > 1))
        .select(F.col("hub.fingerprint").alias("a"), F.explode("near").alias("b"))
        .where("a <> b")
    )


def _components(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """`doc_id`, `digest`, `fingerprint`, its `component` and the component's smallest doc_id, `component_id`."""
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    parts = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = grouped.join(smallest, "component").select("fingerprint", "component", "component_id")
    return prints.join(classes, "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The near-duplicate component of every row of `docs`.

    Returns `doc_id`, `fingerprint` (16 hexadecimal digits) and `component_id`, the smallest
    doc_id that links of `max_bits` or fewer differing bits reach. Null and empty texts share
    fingerprint zero and are linked like others. Rows that repeat a doc_id give a row each. A
    row without a doc_id gets its component's smallest id, or null if there is none. An empty
    table gives an empty result.
    """
    found = _components(docs, shingle_words, max_bits)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """`docs` with one document of each near-duplicate component, the one of smallest doc_id.

    Rows are told apart by doc_id and text: if the smallest doc_id stands on several texts of a
    component, the one of smallest hash stays. Rows without a doc_id stay.
    """
    found = _components(docs, shingle_words, max_bits).where("doc_id IS NOT NULL")
    rows = stored(found.groupBy("component", "doc_id", "digest", (F.col("doc_id") == F.col("component_id")).alias("least")).count(), "near-copies")
    later = rows.where("NOT least").select("doc_id", "digest", F.lit(False).alias("kept"), "count")
    order = Window.partitionBy("component").orderBy("digest")  # the texts of one doc_id
    first = rows.where("least").select("doc_id", "digest", (F.row_number().over(order) == 1).alias("kept"), "count")
    return without_marked(docs, text_hash(), later.unionByName(first))
