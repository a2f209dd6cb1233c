"""Personal data in texts: fixed patterns, and looser candidates judged by boosted trees."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linescope.llm.blocks import row_blocks
from linescope.llm.boosting import BINS, Trees, fit_trees

KINDS = ("email", "ip", "card", "phone")
#: Kind (its number in KINDS), start and end in code points.
Span = tuple[int, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where its digits start, so a long run of digits is read once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def _is_byte(part: str) -> bool:
    """Whether digits make a number up to 255, however many there are."""
    part = part.lstrip("0")
    return len(part) < 3 or (len(part) == 3 and part <= "255")


def _digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def base_spans(text: str) -> list[Span]:
    """All spans of the fixed patterns, by start and then kind.

    Each kind takes its leftmost matches that don't overlap, then drops those that fail its
    check: parts over 255, a wrong number of digits, or a wrong check digit.
    """
    found: list[Span] = []
    last, at = 0, text.find("@")
    while at >= 0:
        domain, start = _DOMAIN.match(text, at), at
        while domain and start > last and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < at:
            last = domain.end()
            found.append((0, start, last))
        at = text.find("@", max(at + 1, last))
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], s[0]))


#: Number-like stretches; the second form also joins groups like " - " does, which may be one number or two.
_NUMBERS = (re.compile(r"[0-9](?:[\x20().:/-]{0,2}[0-9]){6,30}"), re.compile(r"[0-9](?:[\x20().:/-]{0,3}[0-9]){6,30}"))
#: Four short groups with dots between them, spaced or in brackets.
_SPACED_IP = re.compile(r"(?<![0-9])[0-9]{1,3}(?:( ?)[\[(]?\.[\])]?\1[0-9]{1,3}){3}(?![0-9])")
#: Addresses with the signs written out; names and labels are no longer than mail allows.
_WRITTEN = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64} ?(?:[\[(] ?at ?[\])]|@|\bat\b) ?[\w-]{1,63}(?: ?(?:[\[(] ?dot ?[\])]|\.|\bdot\b) ?[\w-]{1,63})+", re.IGNORECASE)
_WRITTEN_SIGNS = ("(at)", "[at]", "( at )", "[ at ]", " dot ", "(dot)", "[dot]", " @ ")
#: Words just before a span that speak for or against personal data.
_CONTEXT = [re.compile(p, re.IGNORECASE) for p in (r"mail|contact|write|reach", r"\bip\b|host|server|address", r"card|visa|credit|pay", r"phone|tel|call|mobile|fax", r"order|invoice|isbn|version|\bid\b|no\.|total|price|date|serial")]


def candidates(text: str, taken: list[Span]) -> list[Span]:
    """Overlapping guesses outside the spans already `taken`; meant to miss little."""
    found: list[Span] = []
    lowered = text.lower()
    if any(sign in lowered for sign in _WRITTEN_SIGNS):
        found += [(0, *m.span()) for m in _WRITTEN.finditer(text)]
    stretches = {m.span() for pattern in _NUMBERS for m in pattern.finditer(text)}
    for first, end in sorted(stretches):
        start = first - 1 if first and text[first - 1] in "+(" else first
        found += [(kind, start, end) for kind in (1, 2, 3)]
    found += [(1, *m.span()) for m in _SPACED_IP.finditer(text) if m.span() not in stretches and all(int(part) <= 255 for part in _DIGITS.findall(m[0]))]
    starts = [start for _, start, _ in taken]
    ends = [-1, *accumulate((end for _, _, end in taken), max)]
    # Of the spans that start before a guess ends, the one that ends last must end before it starts.
    return [s for s in found if ends[bisect_left(starts, s[2])] <= s[1]]


def span_features(text: str, span: Span) -> list[int]:
    """Format and context of a span in small numbers."""
    kind, start, end = span
    inside, before = text[start:end], text[max(0, start - 30) : start]
    groups = _DIGITS.findall(inside)
    around = [text[i] if 0 <= i < len(text) else " " for i in (start - 1, end)]
    values = [
        kind,
        sum(map(len, groups)),
        len(groups),
        max(map(len, groups), default=0),
        min(map(len, groups), default=0),
        *(inside.count(sign) for sign in ".- (:/"),
        inside[0] == "+",
        int(groups[0][0]) if groups else 10,
        *(c.isalnum() + 2 * (not c.isalnum() and not c.isspace()) for c in around),
        *(pattern.search(before) is not None for pattern in _CONTEXT),
    ]
    return [min(BINS - 1, int(v)) for v in values]


@dataclass(frozen=True)
class SpanModel:
    """Trees and, per kind, the least probability that selects a candidate."""

    trees: Trees
    thresholds: tuple[float, ...]

    def extra(self, text: str, taken: list[Span]) -> list[Span]:
        """Candidates that the trees select; of overlapping ones the most probable."""
        guesses = candidates(text, taken)
        if not guesses:
            return []
        chances = self.trees.probability(np.array([span_features(text, s) for s in guesses]))
        chosen: list[tuple[int, int, int]] = []  # Start, end and kind; they never overlap.
        for i in np.argsort(-chances, kind="stable").tolist():
            kind, start, end = guesses[i]
            if chances[i] >= self.thresholds[kind]:
                at = bisect_left(chosen, (start,))
                if (at == 0 or chosen[at - 1][1] <= start) and (at == len(chosen) or end <= chosen[at][0]):
                    chosen.insert(at, (start, end, kind))
        return [(kind, start, end) for start, end, kind in chosen]


def _rewritten(kind: int, found: str, turn: int) -> tuple[str, bool]:
    """A span as people also write it (true), or a number that only looks like it (false)."""
    digits = _digits(found) or "0"
    if kind == 0:
        name, _, domain = found.partition("@")
        return (f"{name} (at) {domain}", f"{name} [at] {domain.replace('.', ' dot ')}", f"{name} at {domain.replace('.', ' dot ')}")[turn % 3], True
    if turn % 2:
        return (f"{digits[:4]}-{digits[4:6]:0>2}-{digits[6:8]:0>2} 10:30", f"{digits[:2]}:{digits[2:4]:0>2}:{digits[4:6]:0>2}.{digits[-3:]}", f"{digits}{digits[:9]}", f"c{digits}e{digits[:2]}b")[turn // 2 % 4], False
    parts = {1: found.split("."), 2: [digits[i : i + 4] for i in range(0, len(digits), 4)], 3: [digits[1:4], digits[4:7], digits[7:]]}[kind]
    return {1: " . ", 2: " - ", 3: "-"}[kind].join(p for p in parts if p), True


_TIME = r"[0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?(?:\.[0-9]+)?"
_DAY, _MONTH = r"(?:0?[1-9]|[12][0-9]|3[01])", r"(?:0?[1-9]|1[0-2])"
_DATE = rf"(?:[12][0-9]{{3}}([-/.]){_MONTH}\1{_DAY}|(?:{_DAY}([-/.]){_MONTH}\2|{_MONTH}([-/.]){_DAY}\3)[12][0-9]{{3}})"
#: Dates, times, and numbers too long for a card.
_LOOK_ALIKE = re.compile(rf"{_DATE}(?: {{1,2}}{_TIME})?|{_TIME}|[0-9]{{20,}}")
#: What stands right before versions, order numbers and the like.
_NUMBERED = re.compile(r"\b(?:order|invoice|isbn|serial|version|release|ticket|article|part)(?: (?:number|no\.?|id|code))?[ :#]*\Z|\bv\.?\Z", re.IGNORECASE)
#: A sentence that ends soon after the word "at".
_SENTENCE_END = re.compile(r"[\w.%+-]+ at [\w-]+\. [\w-]+", re.IGNORECASE)


def _is_look_alike(text: str, span: Span) -> bool:
    """Whether a candidate is surely no personal data."""
    kind, start, end = span
    if kind == 0:
        return _SENTENCE_END.fullmatch(text, start, end) is not None
    if text[start:end].isdigit() and (text[start - 1 : start].isalpha() or text[end : end + 1].isalpha()):
        return True  # Part of a key or a checksum.
    return _LOOK_ALIKE.fullmatch(text, start, end) is not None or _NUMBERED.search(text[max(0, start - 30) : start]) is not None


def _examples(text: str, turn: int) -> Iterator[tuple[list[int], bool]]:
    """Labelled candidates: the spans of fixed patterns as found and rewritten in place, and known look-alikes.

    Other candidates may well be personal data that the patterns miss, so they get no label.
    """
    taken = base_spans(text)
    for kind, start, end in taken:
        yield span_features(text, (kind, start, end)), True
        other, real = _rewritten(kind, text[start:end], turn)
        changed = text[max(0, start - 40) : start] + other + text[end : end + 40]
        at = min(start, 40)
        for guess in candidates(changed, []):
            if guess[1] < at + len(other) and at < guess[2]:
                yield span_features(changed, guess), real and guess[0] == kind
        turn += 1
    for guess in candidates(text, taken):
        if _is_look_alike(text, guess):
            yield span_features(text, guess), False


def fit_span_model(docs: DataFrame, precision: float = 0.95) -> SpanModel:
    """Fit the trees on the examples of all documents.

    The fixed patterns give the labels: their spans are true, and so are the same spans
    rewritten in ways the patterns miss. Dates, times, codes and long numbers put in their place are
    false, and so are dates, times, codes, versions and order numbers in the texts. The examples of a
    third of the documents are held back. Per kind, the threshold is the least probability from which
    on `precision` of those are true.

    Examples with equal features are counted together on the cluster. Features are a few small
    numbers that describe a format, so the counts stay few however many documents there are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[tuple[bytes, bool, bool]] = Counter()
            for part in row_blocks(batch, "text"):
                for i, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    counts.update((bytes(features), real, (i or 0) % 3 == 0) for features, real in _examples(text or "", i or 0))
            features, real, held = zip(*counts, strict=True) if counts else ((), (), ())
            columns = (pa.array(features, pa.binary()), pa.array(real, pa.bool_()), pa.array(held, pa.bool_()), pa.array(counts.values(), pa.int64()))
            yield pa.RecordBatch.from_arrays(list(columns), ["features", "real", "held", "times"])

    keys = ["features", "real", "held"]
    examples = docs.select("doc_id", "text").mapInArrow(run, "features binary, real boolean, held boolean, times long")
    table = examples.groupBy(*keys).agg(F.sum("times").alias("times")).orderBy(*keys).toPandas()
    if table["real"].nunique() < 2:
        return SpanModel(fit_trees(np.zeros((0, 1), dtype=np.int64), np.zeros(0)), (2.0,) * len(KINDS))
    rows = np.frombuffer(b"".join(table["features"]), dtype=np.uint8).reshape(len(table), -1).astype(np.int64)
    real, times, held = table["real"].to_numpy(dtype=float), table["times"].to_numpy(dtype=float), table["held"].to_numpy(dtype=bool)
    trees = fit_trees(rows[~held], real[~held], times[~held])
    chances, thresholds = trees.probability(rows[held]), []
    for kind in range(len(KINDS)):
        own = rows[held][:, 0] == kind
        order = np.argsort(-chances[own], kind="stable")
        ranked, sure, often = chances[own][order], real[held][own][order], times[held][own][order]
        last = np.append(ranked[1:] != ranked[:-1], True) if len(ranked) else np.zeros(0, bool)
        good = np.flatnonzero(last & (np.cumsum(sure * often) >= precision * np.cumsum(often)))
        # Half-way to the next example; where none is below, an even chance is enough.
        low = ranked[good[-1] : good[-1] + 2].mean() if len(good) and good[-1] + 1 < len(ranked) else 0.5
        thresholds.append(max(0.5, float(low)) if len(good) else 2.0)
    return SpanModel(trees, tuple(thresholds))


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """`doc_id`, `base` and `spans` of every row of `docs`: arrays of (`kind`, `start`, `end`).

    `base` has the spans of the fixed patterns, `spans` also those that the trees add.
    Positions count code points, ends are exclusive, order is by start and then kind. Without a
    `model` one is fitted on `docs`. Null and empty texts have no spans; rows that repeat a
    doc_id or have none give a row each.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = model or fit_span_model(texts)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def listed(spans: list[Span]) -> list[dict]:
        return [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(spans, key=lambda s: (s[1], s[0]))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "text"):
                texts = [t or "" for t in part.column("text").to_pylist()]
                base = [base_spans(t) for t in texts]
                spans = [listed(b + known.extra(t, b)) for t, b in zip(texts, base, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(map(listed, base), kind), pa.array(spans, kind)], ["doc_id", "base", "spans"])

    span = "array<struct<kind: string, start: int, end: int>>"
    return texts.mapInArrow(run, f"doc_id long, base {span}, spans {span}")
