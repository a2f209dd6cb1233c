"""Shared steps of the operators that cut repeated stretches out of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linescope.llm.blocks import row_blocks, utf8_list


def ordered_texts(docs: DataFrame) -> DataFrame:
    """`doc_id`, `place` and UTF-8 `body` of every row; `place` is the doc_id where it names one text.

    Rows without a doc_id have no place. If a doc_id stands on different texts, only the text
    of smallest hash has its place. Rows without a place neither lose text nor make others
    lose it.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8").alias("body"))
    repeated = docs.groupBy(F.col("doc_id").cast("long").alias("doc_id")).count().where("count > 1 AND doc_id IS NOT NULL")
    if repeated.isEmpty():
        return texts.select("doc_id", F.col("doc_id").alias("place"), "body")
    hashed = texts.withColumn("hash", F.xxhash64("body"))
    first = hashed.groupBy(F.col("doc_id").alias("place")).agg(F.min("hash").alias("hash_"))
    return hashed.join(first, (F.col("doc_id") == F.col("place")) & (F.col("hash") == F.col("hash_")), "left").select("doc_id", "place", "body")


def first_in_batch(places: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The smallest place of each row's key among these rows. `keys` has a row of numbers each."""
    order = np.lexsort((places, *keys.T))
    sorted_keys = keys[order]
    starts = np.flatnonzero(np.append(True, (sorted_keys[1:] != sorted_keys[:-1]).any(axis=1)))
    out = np.empty(len(places), dtype=np.int64)
    out[order] = np.repeat(places[order][starts], np.diff(np.append(starts, len(places))))
    return out


def merged_spans(packed: np.ndarray, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal stretches covered by spans packed as start << 32 | size.

    Spans that touch belong together; stretches shorter than `least` are left out.
    """
    packed = np.sort(packed)
    starts, ends = packed >> 32, (packed >> 32) + (packed & 0xFFFFFFFF)
    reach = np.maximum.accumulate(ends)
    first = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    starts, ends = starts[first], reach[np.append(first[1:], len(reach)) - 1]
    long = ends - starts >= least
    return starts[long], ends[long]


def without_spans(texts: DataFrame, spans: DataFrame, least: int = 0, whole_characters: bool = False) -> DataFrame:
    """Cut `spans` out of `texts`.

    `texts` comes from `ordered_texts`; `spans` has `place`, `start` and `size` in bytes. Returns
    `doc_id`, `n_bytes`, `n_removed`, `n_spans` and the `kept` bytes. With `whole_characters` a
    stretch is shortened so that it does not split a character.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "body", 8 << 20):
                rows = []
                for body, packed in zip(part.column("body").to_pylist(), part.column("spans"), strict=True):
                    kept, removed, count, at = [], 0, 0, 0
                    if packed.is_valid and len(packed.values):
                        for start, end in zip(*(x.tolist() for x in merged_spans(np.asarray(packed.values), least)), strict=True):
                            while whole_characters and start < end and body[start] & 0xC0 == 0x80:
                                start += 1
                            while whole_characters and start < end < len(body) and body[end] & 0xC0 == 0x80:
                                end -= 1
                            if start < end:
                                kept.append(body[at:start])
                                removed, count, at = removed + end - start, count + 1, end
                    rows.append((len(body), removed, count, b"".join([*kept, body[at:]]) if count else body))
                columns = zip(*rows, strict=True)
                arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *arrays], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    packed = F.shiftleft(F.col("start").cast("long"), 32).bitwiseOR(F.col("size").cast("long"))
    listed = spans.groupBy(F.col("place").alias("at")).agg(F.collect_list(packed).alias("spans"))
    joined = texts.join(listed, F.col("place") == F.col("at"), "left").select("doc_id", "body", "spans")
    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def bodies(part: pa.RecordBatch) -> list[bytes]:
    """The texts of a batch of `ordered_texts`."""
    return utf8_list(part.column("body"))
