"""Token counts of documents, from the number of pieces of every distinct word.

A SentencePiece BPE model never merges across the space that starts a word, so a document has
as many tokens as its words have pieces. Words repeat far more often than they are new: each
distinct word is split once for the whole table, and documents only sum numbers.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linescope.llm.blocks import row_blocks
from linescope.llm.pieces import SPACE, PieceModel

#: Text bytes whose documents share one entry per word. A longer text has a block of its own.
TALLY_BYTES = 8 << 20
#: Most documents of a block, so that a short holds their places.
TALLY_DOCS = 1 << 15
#: Parts of the vocabulary. A task holds the distinct words of one part at a time.
SHARES = 1024
TALLY_SCHEMA = "block long, share int, words string, spreads array<int>, docs array<smallint>, counts array<int>, doc_ids array<long>, sizes array<long>"
TOKEN_SCHEMA = "block long, docs array<smallint>, tokens array<int>, doc_ids array<long>, sizes array<long>"
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _lists(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))


def word_tallies(docs: DataFrame) -> DataFrame:
    """How often each document has each word, in blocks of documents.

    A row holds the words of a block that fall into one share of the vocabulary. They are joined
    by spaces in place of their first space mark; other spaces can't occur. `spreads` says in how many documents each word is;
    `docs` and `counts` list these documents, by their place in the block, and how often they
    have it. One more row per block, without a share, lists the doc_ids and UTF-8 sizes of all
    its documents; its `counts` are their numbers of words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for some in (batch.slice(i, TALLY_DOCS) for i in range(0, batch.num_rows, TALLY_DOCS)):
                for part in row_blocks(some, "text", TALLY_BYTES):
                    yield _tally(block, part, SHARES)
                    block += 1

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, TALLY_SCHEMA)


def _tally(block: int, part: pa.RecordBatch, parts: int) -> pa.RecordBatch:
    texts = [t or "" for t in part.column("text").to_pylist()]
    numbers: dict[str, int] = {}
    found_in, found, counts = [], [], []
    for i, text in enumerate(texts):
        if text:
            tally = Counter(_WORD.findall(SPACE + text.replace(" ", SPACE)))
            found_in.append((i, len(tally)))
            found.extend(numbers.setdefault(w, len(numbers)) for w in tally)
            counts.extend(tally.values())
    shares = np.fromiter((zlib.crc32(w.encode()) % parts for w in numbers), np.int64, len(numbers))
    by_share = np.argsort(shares, kind="stable")
    place = np.empty(len(numbers), np.int64)
    place[by_share] = np.arange(len(numbers))
    word = place[np.array(found, np.int64)]
    doc = np.repeat(*np.array(found_in, np.int64).reshape(-1, 2).T)
    order = np.argsort(word, kind="stable")
    spread = np.bincount(word, minlength=len(numbers))
    share, first = np.unique(shares[by_share], return_index=True)
    names = list(numbers)
    ends = [*first.tolist(), len(names)]
    words = [" ".join([names[k][1:] for k in by_share[a:b].tolist()]) for a, b in zip(ends, ends[1:], strict=False)]
    pair_ends = np.append(0, np.cumsum(spread))[ends]
    totals = np.bincount(doc, weights=np.array(counts), minlength=len(texts)).astype(np.int64) if counts else np.zeros(len(texts), np.int64)
    nothing = pa.nulls(len(words), pa.list_(pa.int64()))
    sizes = [len(t.encode()) for t in texts]
    about = [pa.concat_arrays([nothing, pa.array([c], nothing.type)]) for c in (part.column("doc_id").to_pylist(), sizes)]
    columns = [
        pa.array(np.full(len(words) + 1, block)), pa.array([*share.tolist(), None], pa.int32()), pa.array([*words, None], pa.string()),
        _lists(np.append(spread, len(texts)), np.append(ends, len(names) + 1), pa.int32()),
        _lists(np.append(doc[order], np.arange(len(texts))), np.append(pair_ends, len(word) + len(texts)), pa.int16()),
        _lists(np.append(np.array(counts, np.int64)[order], totals), np.append(pair_ends, len(word) + len(texts)), pa.int32()),
    ]
    return pa.RecordBatch.from_arrays([*columns, *about], _names(TALLY_SCHEMA))


def piece_counts(model: PieceModel, words: list[str]) -> np.ndarray:
    """The number of ids of each word; a character outside the vocabulary counts its UTF-8 bytes."""
    if not words:
        return np.empty(0, np.int64)
    flat, lengths = model.merged(words)
    code = flat.astype(np.int64) - model.size
    ids = 1 + (code > 0x7F).astype(np.int64) + (code > 0x7FF) + (code > 0xFFFF)
    return np.add.reduceat(ids, np.cumsum(lengths) - lengths)


def tallied_tokens(tallies: DataFrame, model: bytes) -> DataFrame:
    """The tallies with tokens in place of words: what each share adds to the documents of a block.

    Every word is one token at least, so the row without a share adds a document's words, and the
    others only add pieces beyond the first. Most frequent words have none and send nothing on.

    A share of the vocabulary comes to one task, one share after the other, and each distinct
    word is split where it is first met.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = PieceModel(model)
        # Pieces of each word beyond the first; None stands for the first pieces of all words.
        known: dict[str | None, int] = {}
        for batch in batches:
            for part in row_blocks(batch, "words"):
                shares = part.column("share").to_pylist()
                known[None] = 1
                rows = [[None] if w is None else [SPACE + x for x in w.split(" ")] for w in part.column("words").to_pylist()]
                new = list(dict.fromkeys(w for w in chain.from_iterable(rows) if w not in known))
                known.update(zip(new, (piece_counts(tables, new) - 1).tolist(), strict=True))
                pieces = np.fromiter(map(known.__getitem__, chain.from_iterable(rows)), np.int64)
                docs, counts = (part.column(c).flatten().to_numpy() for c in ("docs", "counts"))
                tokens = counts * np.repeat(pieces, part.column("spreads").flatten().to_numpy())
                row = np.repeat(np.arange(part.num_rows), pc.list_value_length(part.column("docs")).to_numpy())
                more = tokens > 0
                ends = np.append(0, np.cumsum(np.bincount(row[more], minlength=part.num_rows)))
                columns = [part.column("block"), _lists(docs[more], ends, pa.int16()), _lists(tokens[more], ends, pa.int32()), part.column("doc_ids"), part.column("sizes")]
                yield pa.RecordBatch.from_arrays(columns, _names(TOKEN_SCHEMA))
                if shares[0] != shares[-1]:
                    # The words of earlier shares don't come back; all of the last one's are in this part.
                    known = {w: known[w] for share, words in zip(shares, rows, strict=True) if share == shares[-1] for w in words}

    return tallies.repartition("share").sortWithinPartitions("share").mapInArrow(run, TOKEN_SCHEMA)


def _summed(block: pa.Table) -> pa.Table:
    """The documents of one block with the tokens of all their words."""
    about = block.filter(pc.is_valid(block["doc_ids"]))
    doc_ids, sizes = (pc.list_flatten(about[c]) for c in ("doc_ids", "sizes"))
    docs, tokens = (pc.list_flatten(block[c]).to_numpy() for c in ("docs", "tokens"))
    sums = np.zeros(len(doc_ids), np.int64)
    np.add.at(sums, docs, tokens)
    return pa.table({"doc_id": doc_ids, "n_bytes": sizes, "n_tokens": sums})


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """`doc_id`, UTF-8 `n_bytes` and `n_tokens` of every row of `docs`.

    `model` is the content of a SentencePiece BPE model file. The counts equal the number of ids
    that the sentencepiece library gives, without begin or end marks. Null and empty texts have
    no tokens; rows that repeat a doc_id or have none give a row each. Other columns are ignored.

    However common a word is, it has one entry per block of documents, so no task receives it
    from every document. Blocks are numbered within partitions: pass a table that was read from
    storage, whose partitions stay the same when a lost task is repeated.
    """
    tokens = tallied_tokens(word_tallies(docs), model)
    return tokens.groupBy("block").applyInArrow(_summed, "doc_id long, n_bytes long, n_tokens long")
