"""Repeated passages by content-defined chunks of a gear rolling hash."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linescope.llm.blocks import row_blocks
from linescope.llm.repeats import bodies, first_in_batch, ordered_texts, without_spans


@dataclass(frozen=True)
class ChunkParams:
    """Sizes in bytes."""

    least: int = 24
    most: int = 1024
    #: A chunk ends, beyond its least size, at one position in 2 ** cut_bits.
    cut_bits: int = 4
    #: Repeated chunks are removed where so many bytes in a row repeat.
    passage: int = 100


#: A fixed random number for each byte value.
GEAR = np.random.default_rng(20).integers(0, 1 << 16, 256, dtype=np.uint16)


def gear_hashes(body: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: every step shifts the hash left by one and adds the byte's number.

    In 16 bits only the last 16 bytes matter, so four doublings give all positions at once.
    """
    out = GEAR[body]
    for step in (1, 2, 4, 8):
        out[step:] += out[:-step] << np.uint16(step)
    return out


def chunk_ends(body: bytes, params: ChunkParams) -> list[int]:
    """Where the chunks of a text end; the last one ends with the text."""
    hashes = gear_hashes(np.frombuffer(body, dtype=np.uint8))
    ends, last = [], 0
    for cut in [*(np.flatnonzero(hashes < 1 << (16 - params.cut_bits)) + 1).tolist(), len(body)]:
        while cut - last > params.most:
            last += params.most
            ends.append(last)
        if cut - last >= params.least or cut == len(body) > last:
            ends.append(cut)
            last = cut
    return ends


def repeated_chunks(texts: DataFrame, params: ChunkParams) -> DataFrame:
    """`place`, `start` and `size` of every chunk that an earlier document has too.

    A chunk that repeats within one batch of a task is settled there. So a passage that very
    many documents share reaches the shuffle once per batch, not once per document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, start, size, digests = [], [], [], []
            for part in row_blocks(batch, "body"):
                for at, body in zip(part.column("place").to_pylist(), bodies(part), strict=True):
                    if at is not None:
                        ends = chunk_ends(body, params)
                        starts = [0, *ends[:-1]]
                        place += [at] * len(ends)
                        start += starts[: len(ends)]
                        size += [b - a for a, b in zip(starts, ends, strict=False)]
                        digests += [xxhash.xxh3_128_digest(body[a:b]) for a, b in zip(starts, ends, strict=False)]
            if place:
                keys = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
                places = np.array(place, dtype=np.int64)
                known = first_in_batch(places, keys) < places
                # Settled rows are dealt out by a key of their own.
                keys = np.where(known[:, None], np.stack([places, np.array(start)], axis=1), keys)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(places), pa.array(start, pa.int32()), pa.array(size, pa.int32()), pa.array(known), pa.array(keys[:, 0]), pa.array(keys[:, 1])],
                    ["place", "start", "size", "known", "high", "low"],
                )

    chunks = texts.select("place", "body").mapInArrow(run, "place long, start int, size int, known boolean, high long, low long")
    first = F.min("place").over(Window.partitionBy("known", "high", "low"))
    return chunks.withColumn("first", first).where(F.col("known") | (F.col("first") < F.col("place"))).select("place", "start", "size")


def without_repeated_passages(docs: DataFrame, params: ChunkParams | None = None) -> DataFrame:
    """Every row of `docs` without the passages that a document of smaller doc_id has too.

    Texts are cut into chunks where a rolling hash of the last bytes says so, which an
    insertion elsewhere does not shift. Chunks with the digest of an earlier document's chunk
    are repeated; they are removed where `params.passage` bytes or more repeat in a row, so
    that stock phrases stay. Returns `doc_id`, `n_bytes`, `n_removed`, `n_spans` and `kept`, the
    remaining text in UTF-8.

    Null counts as empty. Rows without a doc_id stay whole; see `ordered_texts` for rows
    that repeat one. An empty table gives an empty result.
    """
    params = params or ChunkParams()
    texts = ordered_texts(docs)
    return without_spans(texts, repeated_chunks(texts, params), params.passage, whole_characters=True)
