"""SentencePiece BPE encoding and decoding in vectorised merge rounds."""

from __future__ import annotations

import codecs
import heapq
import re
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linescope.llm.blocks import row_blocks

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max
#: Symbols of the longest word that takes part in the rounds; a longer one is merged by itself.
ROUND_SYMBOLS = 256
#: Distinct words remembered between blocks of one task.
CACHE_WORDS = 200_000
#: Rows decoded at once.
DECODE_ROWS = 512
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace-each-byte", _each_byte)


class PieceModel:
    """The tables of a SentencePiece BPE model with identity normalisation and byte fallback.

    Symbols are piece ids, and `size + code point` for characters outside the vocabulary.
    """

    def __init__(self, model: bytes) -> None:
        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = lib.get_piece_size()
        pieces = [lib.id_to_piece(i) for i in range(self.size)]
        plain = {p: i for i, p in enumerate(pieces) if not (lib.is_control(i) or lib.is_byte(i) or lib.is_unknown(i) or lib.is_unused(i))}
        self.raw = [b" \xe2\x81\x87 " if lib.is_unknown(i) else b"" if lib.is_control(i) else bytes([int(p[3:5], 16)]) if lib.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.byte_ids = np.zeros(256, dtype=np.int32)
        for i in filter(lib.is_byte, range(self.size)):
            self.byte_ids[self.raw[i][0]] = i
        self.silent = np.array([lib.is_control(i) for i in range(self.size)])
        self.spaced = {i for p, i in plain.items() if p[0] == SPACE}
        self.symbols = np.arange(0x110000, dtype=np.int32) + self.size
        for p, i in plain.items():
            if len(p) == 1:
                self.symbols[ord(p)] = i
        # Every way to join two symbols into a piece. A better score is a smaller rank; equal scores tie.
        scores = -np.array([lib.get_score(i) for i in range(self.size)])
        ranks = np.unique(scores, return_inverse=True)[1]
        self.wide = self.size + 0x110000
        symbol = lambda p: plain.get(p, self.size + ord(p) if len(p) == 1 else None)
        joins = sorted((left * self.wide + right, int(ranks[i]), i) for p, i in plain.items() for k in range(1, len(p)) if (left := symbol(p[:k])) is not None and (right := symbol(p[k:])) is not None)
        self.keys, self.ranks, self.joined = (np.array([*c, last], dtype=t) for c, last, t in zip(zip(*joins, strict=True), (np.iinfo(np.int64).max, NO_PAIR, 0), (np.int64, np.int32, np.int32), strict=True))

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joined piece of each pair of symbols; NO_PAIR where they don't join."""
        keys = left.astype(np.int64) * self.wide + right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_PAIR).astype(np.int32), self.joined[at]

    def merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all words after all merges, in one array, and their number in each word.

        All words lie in one flat array. In each round every word joins its pair of smallest
        rank, the leftmost if several tie; then the array is compacted, and words without a
        pair leave it.
        """
        sizes = np.array(list(map(len, words)), dtype=np.int64)
        long = np.flatnonzero(sizes > ROUND_SYMBOLS)
        alone = [self._merged_alone(words[i]) for i in long.tolist()]
        done = [(long, np.array(list(map(len, alone)), dtype=np.int64), np.concatenate([np.empty(0, np.int32), *alone]))]
        owner = np.flatnonzero(sizes <= ROUND_SYMBOLS)
        lengths = sizes[owner]
        text = "".join(w for w in words if len(w) <= ROUND_SYMBOLS) if len(long) else "".join(words)
        flat = self.symbols[np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)]
        rank, joined = self._ranked(flat, lengths)
        while len(owner):
            starts = np.cumsum(lengths) - lengths
            best = np.minimum.reduceat(rank, starts)
            ready = best == NO_PAIR
            if ready.any():
                leave = np.repeat(ready, lengths)
                done.append((owner[ready], lengths[ready], flat[leave]))
                flat, rank, joined = flat[~leave], rank[~leave], joined[~leave]
                owner, lengths, best = owner[~ready], lengths[~ready], best[~ready]
                if not len(owner):
                    break
                starts = np.cumsum(lengths) - lengths
            hits = np.flatnonzero(rank == np.repeat(best, lengths))
            word = np.repeat(np.arange(len(owner)), lengths)[hits]
            at = hits[np.flatnonzero(np.diff(word, prepend=-1))]
            flat[at] = joined[at]
            last = at + 1 == starts + lengths - 1
            keep = np.ones(len(flat), dtype=bool)
            keep[at + 1] = False
            # The joined symbol's pairs: with the symbol after the removed one, and with the one before.
            rank[at], joined[at] = NO_PAIR, 0
            right = at[~last]
            rank[right], joined[right] = self.pairs(flat[right], flat[right + 2])
            left = at[at > starts] - 1
            rank[left], joined[left] = self.pairs(flat[left], flat[left + 1])
            flat, rank, joined = flat[keep], rank[keep], joined[keep]
            lengths = lengths - 1
        owner, lengths, flat = (np.concatenate(c) for c in zip(*done, strict=True))
        order = np.argsort(owner)
        return flat[_ranges((np.cumsum(lengths) - lengths)[order], lengths[order])], lengths[order]

    def _ranked(self, flat: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joined piece of each symbol with the next of its word."""
        rank, joined = self.pairs(flat, np.append(flat[1:], 0))
        rank[np.cumsum(lengths) - 1] = NO_PAIR
        return rank, joined

    def _merged_alone(self, word: str) -> np.ndarray:
        """The same merges for one very long word, from a queue of its pairs."""
        flat = self.symbols[np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32)]
        rank, joined = (x.tolist() for x in self._ranked(flat, np.array([len(flat)])))
        symbols: list[int] = flat.tolist()
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        queue = [(r, i, symbols[i], symbols[i + 1], j) for i, (r, j) in enumerate(zip(rank, joined, strict=True)) if r != NO_PAIR]
        heapq.heapify(queue)
        while queue:
            _, i, a, b, piece = heapq.heappop(queue)
            k = after[i]
            if symbols[i] != a or k == len(symbols) or symbols[k] != b:
                continue
            symbols[i], symbols[k], after[i] = piece, -1, after[k]
            if after[k] < len(symbols):
                before[after[k]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < len(symbols):
                    r, j = self.pairs(np.array([symbols[x]]), np.array([symbols[y]]))
                    if r[0] != NO_PAIR:
                        heapq.heappush(queue, (int(r[0]), x, symbols[x], symbols[y], int(j[0])))
        return np.array([s for s in symbols if s >= 0], dtype=np.int32)

    def ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and their number in each word.

        A character outside the vocabulary becomes the ids of its UTF-8 bytes.
        """
        flat, sizes = self.merged(words)
        other = np.flatnonzero(flat >= self.size)
        if not len(other):
            return flat, sizes
        raw = [chr(c).encode() for c in (flat[other] - self.size).tolist()]
        counts = np.ones(len(flat), dtype=np.int64)
        counts[other] = list(map(len, raw))
        ends = np.append(0, np.cumsum(counts))
        flat = np.repeat(flat, counts)
        flat[_ranges(ends[other], counts[other])] = self.byte_ids[np.frombuffer(b"".join(raw), dtype=np.uint8)]
        return flat, np.diff(ends[np.append(0, np.cumsum(sizes))])

    def decoded(self, ids: np.ndarray) -> str:
        """The text of `ids`; the space that encoding puts first is taken off again."""
        # Marks without text keep the bytes on their two sides from forming a character.
        parts = np.split(ids, np.flatnonzero(self.silent[ids]))
        text = "".join([b"".join([self.raw[i] for i in part.tolist()]).decode("utf-8", "replace-each-byte") for part in parts])
        first = ids[~self.silent[ids]][:1]
        return text[1:] if len(first) and int(first[0]) in self.spaced else text


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


class _Numbers(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class PieceEncoder:
    """Encodes texts; the ids of words seen before are remembered, up to a fixed number."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.known = _Numbers()
        self.flat, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the number of ids of each text."""
        if len(self.known) > CACHE_WORDS:
            self._forget()
        before = len(self.known)
        words = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        place = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), dtype=np.int64)
        if len(self.known) > before:
            flat, sizes = self.model.ids(list(islice(self.known, before, None)))
            self.flat, self.sizes = np.append(self.flat, flat), np.append(self.sizes, sizes)
        sizes = self.sizes[place]
        flat = self.flat[_ranges((np.cumsum(self.sizes) - self.sizes)[place], sizes)]
        return flat, np.diff(np.append(0, np.cumsum(sizes))[np.cumsum([0, *map(len, words)])])


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """`doc_id` and `ids` (array of int) of every text of `docs`.

    `model` is the content of a SentencePiece BPE model file. The ids equal those of the
    sentencepiece library without begin or end marks and without sampling. Null and empty
    texts have no ids; rows that repeat a doc_id or have none give a row each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(PieceModel(model))
        for batch in batches:
            for part in row_blocks(batch, "text"):
                flat, sizes = encoder.encode([t or "" for t in part.column("text").to_pylist()])
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(flat, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """`encoded` with a column `decoded`: the text of `ids`, as the library decodes it.

    Null ids give an empty text. Ids that aren't in the model are an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = PieceModel(model)
        for batch in batches:
            for part in (batch.slice(i, DECODE_ROWS) for i in range(0, batch.num_rows, DECODE_ROWS)):
                texts = [tables.decoded(np.asarray(x.values) if x.is_valid else np.empty(0, np.int32)) for x in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{schema}, decoded string")
