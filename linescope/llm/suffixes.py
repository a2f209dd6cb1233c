"""Repeated strings of documents, by suffix arrays over the places where repeats can start."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linescope.llm.blocks import row_blocks
from linescope.llm.repeats import bodies, first_in_batch, ordered_texts, without_spans
from linescope.session import stored

#: Bytes of a repeated string, and of the grams that stand for it.
LENGTH = 50
GRAM = 16
#: Strings (by their first byte) that one run holds at most: those that can contain one gram.
RUN = LENGTH - GRAM + 1
#: Texts are hashed in pieces of this size, so that the arrays stay in the processor's cache.
HASH_BYTES = 1 << 17
#: Slices that are held at once while texts are cut up.
SLICES = 1 << 16

_BYTES = np.random.default_rng(50).integers(0, 1 << 64, 256, dtype=np.uint64)
_FACTOR = 0x9E3779B97F4A7C15


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_FACTOR, n, 1 << 64))


def _gram_hashes(text: np.ndarray) -> dict[int, np.ndarray]:
    """Rolling hashes of all strings of 1, 2, 4 ... 32 bytes, by length."""
    hashes = {1: _BYTES[text]}
    for n in (1, 2, 4, 8, 16):
        hashes[2 * n] = hashes[n][:-n] * _power(n) + hashes[n][n:]
    return hashes


def string_runs(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut the strings of LENGTH bytes into runs that share their smallest gram.

    `text` holds documents one after the other, `starts` where they begin. A string belongs to
    the run of its gram of smallest hash, whichever document it is in. Returns per run: first
    string, number of strings, hash of the gram, and hash of all the run's bytes.
    """
    none = np.zeros(0, dtype=np.int64)
    strings = len(text) - LENGTH + 1
    if strings <= 0:
        return none, none, none, none
    hashes = _gram_hashes(text)
    least = (hashes[GRAM] ^ (hashes[GRAM] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    for step in (1, 2, 4, 8, 16, RUN - 32):
        least = np.minimum(least[:-step], least[step:])
    ends = np.append(starts[1:], len(text))
    inside = np.zeros(strings + 1, dtype=np.int8)
    whole = ends - starts >= LENGTH
    inside[starts[whole]] += 1
    inside[ends[whole] - LENGTH + 1] -= 1
    inside = np.cumsum(inside[:strings]) > 0
    new = np.append(True, (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]))
    new[starts[whole]] = True
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, strings))
    first, count = first[inside[first]], count[inside[first]]
    # Repetitive text keeps one smallest gram for long.
    parts = -(-count // RUN)
    turn = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first, count = np.repeat(first, parts) + turn * RUN, np.minimum(RUN, np.repeat(count, parts) - turn * RUN)

    def string_hash(at: np.ndarray) -> np.ndarray:
        return hashes[32][at] * _power(LENGTH - 32) + hashes[16][at + 32] * _power(LENGTH - 48) + hashes[2][at + 48]

    content = string_hash(first) * np.uint64(3) + (string_hash(first + count - 1) ^ count.astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
    return first, count, least[first].view(np.int64), content.view(np.int64)


def _pieces(part: pa.RecordBatch) -> Iterator[tuple[int, int, bytes]]:
    """Place, offset and bytes of stretches that cover all strings of all texts."""
    for place, body in zip(part.column("place").to_pylist(), bodies(part), strict=True):
        if place is not None:
            for at in range(0, max(1, len(body) - LENGTH + 1), HASH_BYTES):
                yield place, at, body[at : at + HASH_BYTES + LENGTH - 1]


def _runs(texts: DataFrame) -> DataFrame:
    """All runs of all texts; those that an earlier document of the same batch has are `known`.

    `spot` holds start, count and known in one number, as there are very many runs.
    """
    names = ["place", "spot", "gram", "content"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part in row_blocks(batch, "body", HASH_BYTES):
                pieces = list(_pieces(part))
                if pieces:
                    places, offsets, parts = zip(*pieces, strict=True)
                    starts = np.cumsum([0, *map(len, parts[:-1])])
                    first, *rest = string_runs(np.frombuffer(b"".join(parts), dtype=np.uint8), starts)
                    owner = np.searchsorted(starts, first, side="right") - 1
                    found.append((np.array(places)[owner], first - starts[owner] + np.array(offsets)[owner], *rest))
            if found:
                place, start, count, gram, content = map(np.concatenate, zip(*found, strict=True))
                known = first_in_batch(place, np.stack([gram, content], axis=1)) < place
                # Settled runs are dealt out by a key of their own.
                gram, content = np.where(known, place * 31 + start, gram), np.where(known, start, content)
                columns = (place, (start << 7) + (count << 1) + known, gram, content)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return texts.select("place", "body").mapInArrow(run, "place long, spot long, gram long, content long")


def _slice_batch(rows: list[tuple], strings: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    """Slices of runs, and single strings keyed by a hash of their own, as one batch."""
    if strings:
        place = np.array([s[0] for s in strings])
        words = np.frombuffer(b"".join(s[2] + b"\0" * 6 for s in strings), dtype="<i8").reshape(-1, 7)
        known = first_in_batch(place, words) < place
        # Settled strings are dealt out by a key of their own.
        keys = np.where(known, place * 31 + np.array([s[1] for s in strings]), (words * _BYTES[:7].view(np.int64)).sum(axis=1))
        rows = rows + [(p, i, k, h, b"" if k else s) for (p, i, s), k, h in zip(strings, known.tolist(), keys.tolist(), strict=True)]
    columns = zip(*rows, strict=True) if rows else [()] * 5
    types = (pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["place", "start", "known", "key", "slice"])


def run_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The slices of the `runs` of each text, in batches of about SLICES rows.

    The more texts there are, the more runs are crowded, and each of those gives up to RUN rows
    for one. So neither a batch of texts nor a long text is cut up as a whole.
    """
    rows, strings = [], []
    for batch in batches:
        for part in row_blocks(batch, "body"):
            for place, body, runs in zip(part.column("place").to_pylist(), part.column("body").to_pylist(), part.column("runs"), strict=True):
                listed = runs.values if runs.is_valid else ()
                for begin in range(0, len(listed), SLICES):
                    for r in listed.slice(begin, SLICES).to_pylist():
                        at, count = r["start"], r["count"]
                        if r["crowded"]:
                            strings += [(place, i, body[i : i + LENGTH]) for i in range(at, at + count)]
                        else:
                            rows.append((place, at, False, r["gram"], body[at : at + count + LENGTH - 1]))
                        if len(rows) + len(strings) >= SLICES:
                            yield _slice_batch(rows, strings)
                            rows, strings = [], []
    yield _slice_batch(rows, strings)


def _slices(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the `wanted` runs, keyed so that equal strings meet.

    Runs go by their gram. Where a gram stands in very many different runs, each string
    goes by its own hash instead.
    """
    listed = wanted.groupBy(F.col("place").alias("at")).agg(F.collect_list(F.struct("start", "count", "gram", "crowded")).alias("runs"))
    joined = texts.join(listed, F.col("place") == F.col("at"), "left").select("place", "body", "runs")
    return joined.mapInArrow(run_slices, "place long, start int, known boolean, key long, slice binary")


def earlier_factors(place: np.ndarray, slices: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Strings of LENGTH bytes in `slices` that also start in a slice of a smaller place.

    Returns slice number and offset of each. This is the longest-previous-factor test at
    LENGTH: suffixes are put in order by their first LENGTH bytes. The previous and the next
    suffix of smaller place share the longest factors with a suffix, so a factor that long
    exists exactly when one of the two lies in the stretch of equal beginnings.
    """
    sizes = np.array(list(map(len, slices)))
    counts = np.maximum(0, sizes - LENGTH + 1)
    owner = np.repeat(np.arange(len(slices)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    text = np.frombuffer(b"".join(slices), dtype=np.uint8)
    if not len(owner):
        return owner, offset
    begin = (np.cumsum(sizes) - sizes)[owner] + offset
    suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, LENGTH)[begin])
    padded = np.zeros((len(begin), 56), dtype=np.uint8)
    padded[:, :LENGTH] = suffixes
    words = padded.view(">u8")
    order = np.lexsort(words.T[::-1])
    words = words[order]
    stretch = np.flatnonzero(np.append(True, (words[1:] != words[:-1]).any(axis=1)))
    places = place[owner][order]
    smallest = np.repeat(np.minimum.reduceat(places, stretch), np.diff(np.append(stretch, len(places))))
    hit = order[places > smallest]
    return owner[hit], offset[hit]


def _matches(slices: DataFrame) -> DataFrame:
    """`place`, `start`, `size` of the strings in `slices` that start in an earlier document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def settled(table: pa.Table) -> pa.RecordBatch:
            place, start = table["place"].to_numpy(), table["start"].to_numpy()
            known = np.asarray(table["known"].to_numpy(), dtype=bool)
            owner, offset = earlier_factors(place, table["slice"].to_pylist())
            where = np.append(owner, np.flatnonzero(known))
            offset = np.append(offset, np.zeros(known.sum(), dtype=np.int64))
            return pa.RecordBatch.from_arrays([pa.array(place[where]), pa.array((start[where] + offset).astype(np.int32)), pa.array(np.full(len(where), LENGTH, np.int32))], ["place", "start", "size"])

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                keys = np.concatenate([np.asarray(b.column("key")) for b in held])
                last = int(np.searchsorted(keys, keys[-1]))  # rows come in order of key; the last one may go on
                if last >= 4096:
                    table = pa.Table.from_batches(held)
                    yield settled(table.slice(0, last))
                    held = table.slice(last).combine_chunks().to_batches()
        if held:
            yield settled(pa.Table.from_batches(held))

    return slices.repartition("key").sortWithinPartitions("key").mapInArrow(run, "place long, start int, size int")


def without_repeated_strings(docs: DataFrame, crowded_runs: int = 1000) -> DataFrame:
    """Every row of `docs` without the bytes of strings that start in a smaller doc_id's text too.

    Texts are UTF-8 bytes, strings have LENGTH bytes, and all are judged on the input. Returns
    `doc_id`, `n_bytes`, `n_removed`, `n_spans` (maximal removed stretches) and `kept`.

    A suffix array of everything would need every suffix in the shuffle. Instead the strings
    of each text are grouped into runs by the gram of smallest hash they contain; equal strings
    fall into runs of the same gram. A run that an earlier document has byte for byte is
    repeated as a whole. Only runs that share a gram but differ, at the edges of repeats and
    in chance resemblances, send their bytes; suffix order over these finds the strings that
    have an earlier occurrence. Grams in more than `crowded_runs` different runs are dealt
    out string by string, so no group grows with the corpus.

    Null counts as empty. Rows without a doc_id stay whole; see `ordered_texts` for rows
    that repeat one. An empty table gives an empty result.
    """
    texts = ordered_texts(docs)
    gram = Window.partitionBy("gram")
    runs = (
        _runs(texts)
        .withColumn("first", F.min("place").over(Window.partitionBy("gram", "content")))
        .withColumn("alike", F.min("content").over(gram) == F.max("content").over(gram))
        .withColumn("crowded", F.count("*").over(gram) > crowded_runs)
    )
    repeated = (F.col("spot").bitwiseAND(F.lit(1)) == 1) | (F.col("first") < F.col("place"))
    start, count = F.shiftright("spot", 7).cast("int"), F.shiftright("spot", 1).bitwiseAND(F.lit(63)).cast("int")
    runs = stored(
        runs.where(repeated | ~F.col("alike")).select("place", start.alias("start"), count.alias("count"), "gram", "crowded", repeated.alias("repeated")), "string-runs"
    )
    whole = runs.where("repeated").select("place", "start", (F.col("count") + LENGTH - 1).alias("size"))
    # Written out, so that the shuffled slices are gone before the texts are shuffled again.
    partly = stored(_matches(_slices(texts, runs.where("NOT repeated"))), "string-matches")
    return without_spans(texts, whole.unionByName(partly))
