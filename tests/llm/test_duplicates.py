"""Duplicate operators against brute force on small rows that the tests make up."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linescope.llm import chunks, components, exact, quality, simhash, suffixes

ODD = [(1, "same  text"), (2, "same\ttext"), (2, "same\ttext"), (None, "same text"), (3, None), (4, ""), (None, None), (5, "x" * 9000), (6, "x" * 9000), (7, "x" * 8999 + "y"), (2, "other")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "a", 0) for i, t in ODD], "doc_id long, text string, keep_id string, component_id int")


def _overlapping_texts(seed: int, count: int) -> list[tuple[int, str]]:
    """Made-up texts put together from overlapping pieces of a few long ones."""
    rng = random.Random(seed)
    sources = ["".join(rng.choice("abcde fé") for _ in range(400)) for _ in range(8)]
    rows = []
    for i in range(count):
        parts = []
        for _ in range(rng.randrange(6)):
            source, at = rng.choice(sources), rng.randrange(380)
            parts.append(source[at : at + rng.randrange(1, 160)])
            parts.append(rng.choice(["", "", "", "ab", "x"]) * rng.randrange(10, 90))
        rows.append((i * 7 % count, "".join(parts)))
    return rows


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(201, 200), (5, 5), (None, 3)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {len({got[n] for n in group}) for group in (range(1, 61), range(100, 160), (200, 201))} == {1}
    assert len(set(got.values())) == 3 and len(got) == 122


@pytest.mark.parametrize("max_bits", [1, 2, 3])
@pytest.mark.parametrize("bucket_rows", [512, 1])
def test_near_links_connect_what_brute_force_connects(spark, max_bits, bucket_rows):
    rng = random.Random(max_bits)
    prints = {rng.getrandbits(64) for _ in range(12)}
    for _ in range(60):
        prints.add(rng.choice(sorted(prints)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = {(r.a, r.b) for r in simhash.near_links(df, max_bits, bucket_rows).collect()}
    near = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= max_bits}

    def parts(edges):
        group = {p: {p} for p in signed}
        for a, b in edges:
            if group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
        return {frozenset(g) for g in group.values()}

    assert all(((a ^ b) % (1 << 64)).bit_count() <= max_bits for a, b in links)
    assert parts(links) == parts(near)


def test_near_duplicates_of_odd_rows(spark, odd):
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == len(ODD)
    assert {r.component_id for r in rows if r.fingerprint == "0" * 16} == {3}
    assert simhash.near_duplicates(odd.limit(0)).count() == 0
    assert simhash.without_near_duplicates(odd).columns == odd.columns


def test_exact_duplicates_match_grouping_in_python(spark, odd):
    def key(text):
        return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")

    got = exact.exact_duplicates(odd).collect()
    assert len(got) == len(ODD)
    for i, text in ODD:
        ids = [j for j, t in ODD if key(t) == key(text)]
        keep = min((j for j in ids if j is not None), default=None)
        digest = hashlib.sha256(key(text).encode()).hexdigest()
        assert (i, keep, len(ids), i is None or i == keep, digest) in [tuple(r) for r in got]
    kept = exact.without_exact_duplicates(odd.where("doc_id <> 2"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 5, 7]
    assert exact.exact_duplicates(odd.limit(0)).count() == 0


@pytest.mark.parametrize("crowded_runs", [1000, 3])
def test_repeated_strings_match_brute_force(spark, crowded_runs):
    rows = _overlapping_texts(4, 120)
    first: dict[bytes, int] = {}
    for i, text in sorted(rows):
        body = text.encode()
        for p in range(len(body) - 49):
            first.setdefault(body[p : p + 50], i)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in suffixes.without_repeated_strings(df, crowded_runs).collect()}
    for i, text in rows:
        body = text.encode()
        cut = np.zeros(len(body) + 2, dtype=bool)
        for p in range(len(body) - 49):
            if first[body[p : p + 50]] < i:
                cut[p + 1 : p + 51] = True
        kept = bytes(b for b, c in zip(body, cut[1:], strict=False) if not c)
        assert (got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (cut.sum(), (cut[1:] & ~cut[:-1]).sum(), kept)


def test_many_crowded_runs_are_cut_up_in_small_batches():
    # Made-up texts in which every run is crowded.
    body, n = bytes(range(33, 123)) * 20, 200
    runs = [[{"start": at, "count": 35, "gram": 1, "crowded": True} for at in range(0, 1700, 35)]] * n
    kind = pa.list_(pa.struct([("start", pa.int32()), ("count", pa.int32()), ("gram", pa.int64()), ("crowded", pa.bool_())]))
    batch = pa.RecordBatch.from_arrays([pa.array(range(n), pa.int64()), pa.array([body] * n, pa.binary()), pa.array(runs, kind)], ["place", "body", "runs"])
    sizes = [b.num_rows for b in suffixes.run_slices(iter([batch]))]
    assert sum(sizes) == n * 35 * len(runs[0])
    assert max(sizes) <= suffixes.SLICES + suffixes.RUN


def test_a_string_of_very_many_documents_makes_no_large_group(spark):
    texts = spark.createDataFrame([(i, bytearray(b"x" * 25 + b"y" * 25)) for i in range(400)], "place long, body binary").repartition(2)
    wanted = texts.selectExpr("place", "0 AS start", "1 AS count", "7L AS gram", "true AS crowded")
    slices = suffixes._slices(texts, wanted)
    assert slices.count() == 400 and max(r["count"] for r in slices.groupBy("key").count().collect()) <= 20
    assert suffixes._matches(slices).count() == 399


@pytest.mark.parametrize("operator", [suffixes.without_repeated_strings, chunks.without_repeated_passages])
def test_cutting_odd_rows(spark, odd, operator):
    rows = operator(odd).collect()
    assert len(rows) == len(ODD)
    assert all(r.n_removed == 0 for r in rows if r.doc_id is None)
    assert sum(r.n_removed for r in rows if r.doc_id == 6) > 8000
    assert operator(odd.limit(0)).count() == 0


def test_long_passages_are_cut_and_clean_texts_stay(spark):
    rng = random.Random(9)

    def prose(words):
        return " ".join("".join(rng.choice("abdefghiklmnoprstuvé") for _ in range(rng.randrange(2, 10))) for _ in range(words))

    passage = prose(80)
    rows = [(i, prose(200) if i % 2 else f"{prose(100 + i)} {passage} {prose(60)}") for i in range(40)]
    got = {r.doc_id: r for r in chunks.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [i for i in got if got[i].n_removed] == [i for i in got if i % 2 == 0 and i > 0]
    for i, text in rows:
        assert len(text.encode()) - got[i].n_removed == len(got[i].kept)
        bytes(got[i].kept).decode()


def test_rows_that_share_an_id_are_judged_each(spark):
    rows = [(1, "a", 0), (2, "a", 0), (2, "other text", 0), (3, "b", 0), (3, "b", 0), (None, "b", 0), (4, None, 0), (4, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    kept = exact.without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "b"), (1, "a"), (2, "other text"), (3, "b"), (4, "")]


def test_near_duplicates_that_share_an_id_are_judged_each(spark):
    rows = [(1, "one two three"), (2, "One two three"), (2, "quite another text"), (3, "b c"), (3, "B c"), (3, "b c"), (None, "b c")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, digest int, kept int")
    left = sorted((r.doc_id or 0, r.text.lower()) for r in simhash.without_near_duplicates(docs).collect())
    assert left == [(0, "b c"), (1, "one two three"), (2, "quite another text"), (3, "b c")]


def test_rejected_documents_do_not_take_others_of_their_id_along(spark):
    rows = [(i, ("fine words here " if i % 2 else "%%% ### junk ") * 5) for i in range(200)]
    docs = spark.createDataFrame([*rows, (1000, rows[0][1]), (1000, rows[1][1])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2 == 1) for i in range(200)], "doc_id long, good boolean")
    left = quality.good_documents(docs, labels, F.lit("s"), F.lit("p"))
    assert [r.text for r in left.where("doc_id = 1000").collect()] == [rows[1][1]] and left.count() == 101
