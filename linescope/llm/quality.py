"""Document quality from a text classifier and empirical-Bayes posteriors of sites."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linescope.llm.blocks import row_blocks, utf8_list
from linescope.llm.rows import text_hash
from linescope.session import stored

WORD_SLOTS = 1 << 18
#: Steps of each measure of a text's shape; they follow the word slots.
SHAPE_STEPS = 24
SHAPES = 8
SLOTS = WORD_SLOTS + SHAPES * SHAPE_STEPS

#: Translations that leave only lower-cased words, or only runs of punctuation.
_WORD_BYTES = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))
_MARK_BYTES = bytes(32 if c > 127 or chr(c).isalnum() else c for c in range(256))
#: Byte classes: 0 lower-case letter or beyond ASCII, 1 upper case, 2 digit, 3 white space, 4 other.
_CLASSES = np.array([0 if c > 127 or 97 <= c <= 122 else 1 if 65 <= c <= 90 else 2 if 48 <= c <= 57 else 3 if c in b" \t\n\r\v\f" else 4 for c in range(256)], dtype=np.uint8)


@dataclass(frozen=True)
class QualityParams:
    """Settings of the classifier and of the decision."""

    #: Labelled documents that the classifier is fitted on, at most.
    sample_rows: int = 20_000
    #: A word counts if at least so many of them have it.
    least_documents: int = 5
    epochs: int = 20
    ridge: float = 1e-5
    #: Documents of at least this posterior probability are kept.
    threshold: float = 0.5


def text_features(text: bytes) -> np.ndarray:
    """The slots that a text sets: for each distinct word, word beginning and run of marks, and for each measure of shape."""
    words = text.translate(_WORD_BYTES).split()
    distinct = set(words)
    counts = np.bincount(_CLASSES[np.frombuffer(text, dtype=np.uint8)], minlength=5).tolist()
    size, total = max(1, len(text)), max(1, len(words))
    tokens = text.split()
    shares = [
        min(1.0, math.log2(size) / 20),
        counts[1] / size,
        counts[2] / size,
        counts[3] / size,
        min(1.0, 4 * counts[4] / size),
        len(distinct) / total,
        min(1.0, sum(map(len, distinct)) / max(1, len(distinct)) / 16),
        len(set(tokens)) / max(1, len(tokens)),
    ]
    shape = [WORD_SLOTS + i * SHAPE_STEPS + min(SHAPE_STEPS - 1, int(s * SHAPE_STEPS)) for i, s in enumerate(shares)]
    # Word beginnings carry what inflected and compound forms share.
    marks = set(text.translate(_MARK_BYTES).split())
    parts = distinct | marks | {b"^" + w[:4] for w in distinct} | {b"^" + w[:5] for w in distinct}
    return np.array([*{zlib.crc32(w) % WORD_SLOTS for w in parts}, *shape], dtype=np.int32)


def _with_features(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [text_features(t) for t in utf8_list(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(slots, pa.list_(pa.int32()))], ["good", "slots"])

    return docs.mapInArrow(run, "good boolean, slots array<int>")


def fit_classifier(docs: DataFrame, labels: DataFrame, params: QualityParams) -> np.ndarray:
    """Weights of a logistic regression for "good" on binary text features; the last is the bias.

    `labels` has `doc_id` and boolean `good`. At most `params.sample_rows` labelled documents
    are used, those of smallest hash. With one kind of label only, all weights but the bias
    are zero.
    """
    chosen = labels.where("doc_id IS NOT NULL AND good IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(params.sample_rows)
    chosen = chosen.select(F.col("doc_id").alias("labelled_id"), "good")
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    sample = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("good", "text")
    table = _with_features(sample).toArrow().combine_chunks()
    good = np.array(table["good"].to_pylist(), dtype=np.float64)
    weights = np.zeros(SLOTS + 1)
    if not 0 < good.sum() < len(good):
        weights[-1] = 20.0 if not len(good) or good[0] else -20.0
        return weights
    lists = table["slots"].combine_chunks()
    flat, offsets = np.asarray(lists.flatten()), np.append(0, np.cumsum(np.asarray(lists.value_lengths())))
    common = np.bincount(flat, minlength=SLOTS) >= params.least_documents
    common[WORD_SLOTS:] = True
    steps = np.full(SLOTS + 1, 1e-8)
    order = np.random.default_rng(5)
    turns = len(good) // max(16, len(good) // 100) + 1
    for _ in range(params.epochs):
        for rows in np.array_split(order.permutation(len(good)), turns):
            sizes = offsets[rows + 1] - offsets[rows]
            ends = np.cumsum(sizes)
            slots = flat[np.repeat(offsets[rows] - (ends - sizes), sizes) + np.arange(ends[-1])]
            used = common[slots]
            slots, row = slots[used], np.repeat(np.arange(len(rows)), sizes)[used]
            score = np.bincount(row, weights[slots], minlength=len(rows)) + weights[-1]
            error = 1 / (1 + np.exp(-score)) - good[rows]
            slope = np.append(np.bincount(slots, error[row], minlength=SLOTS), error.sum()) / len(rows) + params.ridge * weights
            steps += slope**2
            weights -= 0.2 * slope / np.sqrt(steps)
    return weights


def text_evidence(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """`doc_id`, text hash `digest`, `site`, `section` and the classifier's log odds `evidence` for every row."""
    named = ["doc_id", "digest", "site", "section"]
    known = weights.astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "text"):
                odds = [float(known[text_features(t)].sum() + known[-1]) for t in utf8_list(part.column("text"))]
                yield pa.RecordBatch.from_arrays([*map(part.column, named), pa.array(odds, pa.float64())], [*named, "evidence"])

    return docs.mapInArrow(run, "doc_id long, digest long, site string, section string, evidence double")


def _probability(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def _log_odds(share: Column) -> Column:
    share = F.least(F.greatest(share, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(share / (1 - share))


def _pull(groups: DataFrame, center: str) -> float:
    """How many documents the parent's mean counts for, from the spread within and between groups.

    `groups` has `n`, `total` and `squares` of the scores per group, and the parent's mean.
    """
    mean = F.col("total") / F.col("n")
    n, kinds, within, between, even = groups.agg(
        F.sum("n"), F.count("*"), F.sum(F.col("squares") - F.col("total") * mean), F.sum(F.col("n") * (mean - F.col(center)) ** 2), F.sum(F.col("n") ** 2)
    ).first()
    if not n or n <= kinds or kinds < 2:
        return 1e9
    inside = within / (n - kinds)
    across = (between - (kinds - 1) * inside) / (n - even / n)
    return min(1e9, inside / across) if across > 0 else 1e9


def score_quality(docs: DataFrame, labels: DataFrame, site: Column, section: Column, params: QualityParams | None = None) -> DataFrame:
    """The probability that each row of `docs` is a good document.

    `labels` has `doc_id` and boolean `good`; `site` and `section` are columns of `docs` for
    the host and the path below it. Returns `doc_id`, `evidence` (the classifier's log odds),
    `site_share` (the section's posterior share of good documents), `score` and `kept`.

    The classifier's scores of all documents are summed per section and site. A section's
    mean is shrunk towards its site's, and that towards the global mean, the more so the
    fewer documents it has; the strength comes from the spread within and between groups. The
    posterior then moves the classifier's odds by how far the section lies from the average.

    Null texts count as empty; a null site or section is a group of its own. Rows that
    repeat a doc_id are scored each. Without usable labels all rows are kept.
    """
    return _scored(docs, labels, site, section, params).drop("digest")


def _scored(docs: DataFrame, labels: DataFrame, site: Column, section: Column, params: QualityParams | None) -> DataFrame:
    """The result of `score_quality`, with the hash of each text as `digest`."""
    params = params or QualityParams()
    weights = fit_classifier(docs, labels, params)
    narrow = docs.select(F.col("doc_id").cast("long"), site.cast("string").alias("site"), section.cast("string").alias("section"), F.col("text").cast("string"), text_hash().alias("digest"))
    scored = stored(text_evidence(narrow, weights), "text-evidence")
    chance = _probability(F.col("evidence"))
    sections = stored(scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum(chance).alias("total"), F.sum(chance**2).alias("squares")), "sections")
    center = sections.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    sites = sections.groupBy("site").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares"))).withColumn("center", F.lit(center))
    pull = _pull(sites, "center")
    sites = sites.select(F.col("site").alias("site_"), ((F.col("total") + pull * center) / (F.col("n") + pull)).alias("site_mean"))
    inner = sections.join(sites, F.col("site").eqNullSafe(F.col("site_")))
    pull = _pull(inner, "site_mean")
    inner = inner.select("site_", F.col("section").alias("section_"), ((F.col("total") + pull * F.col("site_mean")) / (F.col("n") + pull)).alias("site_share"))
    score = _probability(F.col("evidence") + _log_odds(F.col("site_share")) - _log_odds(F.lit(center)))
    return (
        scored.join(inner, F.col("site").eqNullSafe(F.col("site_")) & F.col("section").eqNullSafe(F.col("section_")))
        .select("doc_id", "digest", "evidence", "site_share", score.alias("score"))
        .withColumn("kept", F.col("score") >= params.threshold)
    )


def good_documents(docs: DataFrame, labels: DataFrame, site: Column, section: Column, params: QualityParams | None = None) -> DataFrame:
    """`docs` without the rows that `score_quality` rejects; rows without a doc_id stay.

    Rows are told apart by doc_id and text. Those equal in both go if one of them is rejected.
    """
    rejected = _scored(docs, labels, site, section, params).where(~F.col("kept")).select("doc_id", "digest").distinct()
    packed = docs.select(F.struct("*").alias("document"), text_hash().alias("content"))
    same = (F.col("document.doc_id") == F.col("doc_id")) & (F.col("content") == F.col("digest"))
    return packed.join(rejected, same, "left_anti").select("document.*")
