"""Text, mixing and search operators on small rows that the tests make up."""

import math
import os
import random
import re
import time

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from linescope.llm import main_text, mixing, neighbours, personal_data, pieces, quality, queries


@pytest.fixture(scope="module")
def model():
    return queries.piece_model()


def _strange_texts() -> list[str]:
    rng = random.Random(1)
    parts = [" ", "  ", "▁", "a", "the", "ing", "\n", "\t", "é", "漢", "😀", "\x00", "<s>", "<0x41>", "1", "00", "ﬁ", "\r\n", "<unk>", "zzzzz"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(1500)]
    return [*texts, "", " ", " " * 700, "a" * 3000, "ab c" * 900, "漢字" * 300, "x" * 257 + " " * 20 + "yz" * 200]


def test_pieces_equal_the_library(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = _strange_texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, None, "x")], "doc_id long, text string, ids string")
    rows = pieces.decode_pieces(pieces.encode_pieces(df, model), model).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        ids = library.encode(texts[r.doc_id] if r.doc_id is not None else "")
        assert (r.ids, r.decoded) == (ids, library.decode(ids))
    assert pieces.encode_pieces(df.limit(0), model).count() == 0


def test_decoding_any_ids_equals_the_library(model):
    library, own, rng = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceModel(model), random.Random(2)
    for _ in range(2000):
        ids = [rng.choice([rng.randrange(3, 259), rng.randrange(own.size), rng.randrange(3)]) for _ in range(rng.randrange(1, 8))]
        assert own.decoded(np.array(ids, dtype=np.int32)) == library.decode(ids)


def test_mix_reaches_targets_and_repeats_itself(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.randrange(30)), rng.choice(["a", "a", "a", "a", "b", "c", None])) for i in range(3000)] + [(None, None, "b"), (7, "w", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    weights = mixing.cycled_weights(docs, (5.0, 2.0, 1.0))
    assert {r.source: r.weight for r in weights.collect()} == {"a": 5.0, "b": 2.0, "c": 1.0, None: 5.0}
    got = mixing.mix_sources(docs, weights).collect()
    assert len(got) == len(rows)
    total = sum(len((t or "").split()) for _, t, _ in rows)
    assert sum(r.size for r in got) == total and total - 60 <= sum(r.taken for r in got) <= total
    sizes = {r.source: (r.source_size, r.target) for r in got}
    assert sum(t for _, t in sizes.values()) == pytest.approx(total)
    level = max(t / w for (_, t), w in ((sizes[s], w) for s, w in (("a", 5), ("b", 2), ("c", 1), (None, 5))))
    for source, weight in (("a", 5), ("b", 2), ("c", 1), (None, 5)):
        size, target = sizes[source]
        assert target == pytest.approx(min(3 * size, level * weight))
        assert abs(sum(r.taken for r in got if r.source == source) - target) <= 60
    assert all(r.taken == r.copies * r.size and r.copies <= 3 for r in got)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(7), weights).collect()))
    assert mixing.mixed_documents(docs.where("doc_id > 7"), weights).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0


def test_quality_holds_on_documents_not_fitted_on(spark):
    # Made-up prose, symbol junk and insults.
    rng = random.Random(5)
    words = ["".join(rng.choice("abdeilmnorstu") for _ in range(rng.randrange(2, 9))) for _ in range(300)]

    def text(kind):
        body = [rng.choice(words) for _ in range(80)]
        if kind == 1:
            body = [w + "%%%" for w in body]
        if kind == 2:
            body[rng.randrange(80)] = "grumbleface"
        return " ".join(body)

    rows = [(i, text(i % 5), "s" if i % 3 else None, "x", i % 5 not in (1, 2)) for i in range(1500)]
    docs = spark.createDataFrame([(*r[:4],) for r in rows] + [(None, None, None, None)], "doc_id long, text string, source string, site string")
    labels = spark.createDataFrame([(r[0], r[4]) for r in rows if r[0] % 2], "doc_id long, good boolean")
    got = {r.doc_id: r.kept for r in quality.score_quality(docs, labels, F.col("source"), F.col("site")).collect()}
    held = [r for r in rows if r[0] % 2 == 0]
    assert len(got) == len(rows) + 1
    assert np.mean([got[r[0]] == r[4] for r in held]) > 0.95
    assert quality.good_documents(docs, labels.limit(0), F.col("source"), F.col("site")).count() == len(rows) + 1


PAGE = """<html><head><title>t</title><style>p{}</style></head><body><header><h1>Site</h1></header><div class="menu"><a href=/>A</a></div>
<div class="post12 content"><h1>Title &amp; more</h1><p>One <b>two</b>
 three.<br>four<p>Five<div class="ad">BUY</div><ul><li>six</ul><script>if (a<b) "</p>"</script><section id=comments><p>Nice!</p></section>
<form>Name<input></form>seven</div><div class=note>x</div><footer>c</footer></body></html>"""


def test_main_text_of_pages(spark):
    rows = [(1, "https://a.example/x", PAGE), (2, None, None), (3, "no url", "plain &lt; text"), (4, "https://a.example/y", PAGE.replace("post12", "post7").replace("Five", "V" * 40000))]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame([(*r, "p") for r in rows], "page_id long, url string, html string, path string")).collect()}
    text = "Title & more\n\nOne two three. four\n\nFive\n\nsix\n\nseven"
    assert got == {1: text, 2: "", 3: "plain < text", 4: text.replace("Five", "V" * 40000)}


def _own_text(html):
    return main_text.main_text(main_text.read_page(html)).split("\n\n")


def test_main_text_takes_the_whole_article_around_its_longest_part():
    long, short, links = "Long words. " * 250, "Short words. " * 40, "<p><a href=/>More of the same kind of news from elsewhere, every day</a></p>" * 5
    long_text, short_text = long.strip(), short.strip()
    assert _own_text(f"<body><article><h1>Head</h1><p>Lead</p><div class=body>{long}</div></article><div>{links}</div>") == ["Head", "Lead", long_text]
    assert _own_text(f"<body><article><div class=a>{short}</div><div class=b>{long}</div></article>") == [short_text, long_text]
    assert _own_text(f"<body><div>Us</div><div class=post><h1>Head</h1><div class=a>{long}</div><div class=b>{short}</div></div><div>{links}</div>") == ["Head", long_text, short_text]
    assert _own_text(f"<body><main><article>{long}</article><article>{short}</article></main><div>All rights reserved</div>") == [long_text]


def test_main_text_survives_names_that_only_sound_like_asides():
    long, talk = ("Long words. " * 250).strip(), ("I think so too. " * 400).strip()
    assert _own_text(f'<body><div class="content has-sidebar"><h1>Head</h1><p>{long}</div>') == ["Head", long]
    assert _own_text(f'<body><div class="sidebar layout"><article><p>{long}</article></div><div class=sidebar>Also here</div>') == [long]
    assert _own_text(f'<body><div class=widget><p>{long}</div><div class=ad>Buy</div>') == [long]
    assert _own_text(f'<body><div class=post><div class="entry-header"><h1>Head</h1></div><div class=text>{long}</div></div>') == ["Head", long]
    assert _own_text(f'<body><form action=/><div class=menu>Home</div><h1>Head</h1><p>{long}</form>') == ["Head", long]
    assert _own_text(f"<body><div class=ad>{'Buy this. ' * 9}</div><article><h1>Head</h1><p>Brief news today.</article>") == ["Head", "Brief news today."]
    assert _own_text(f'<body><article><p>{long}</article><div id=comments>{talk}</div><form>Your name</form>') == [long]


def test_main_text_keeps_formulas_and_opens_what_ends_in_a_slash():
    long = ("Long words. " * 50).strip()
    formula = '<math><mi>x</mi><mo>&lt;</mo><mn>2</mn><annotation encoding="application/x-tex">x \\lt 2</annotation></math>'
    assert _own_text(f"<body><article data-url=/x/><p>{long} Here {formula} holds.</article><div>Other</div>") == [f"{long} Here x<2 holds."]
    page = main_text.read_page(f"<body><form action=/><h1>Head</h1><p>{long}</form>")
    assert page.tags[page.blocks[0][0]] == "form"


def test_main_text_of_stray_marks_takes_no_time():
    began = time.monotonic()
    assert _own_text("x <y " * 200_000) == [("x <y " * 200_000).strip()]
    assert _own_text("<div>" * 100_000 + "deep" + "</section>" * 100_000) == ["deep"]
    assert _own_text("<svg " * 200_000 + "<!-- gone") == [("<svg " * 200_000).strip()]
    assert time.monotonic() - began < 20


def test_main_text_of_hosts_with_several_templates(spark):
    long = ("Long words. " * 100).strip()
    news = f"<body><div class=news>{long}</div>"
    guide = f"<body><div class=news>Read our news.</div><div class=guide>{long} Guide.</div>"
    lone = f"<body><div class=news>Read our news.</div><div class=lone>{long} Lone.</div>"
    rows = [(i, "https://a.example/", news) for i in range(60)] + [(i, "https://a.example/", guide) for i in range(60, 80)] + [(80, "https://a.example/", lone)]
    rows += [(i, None, news) for i in range(81, 90)] + [(90, None, "<body><div class=news>Read our news, every day.</div><div class=x>Some more words than there.</div>")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {got[i] for i in (*range(60), *range(81, 90))} == {long}
    assert {got[i] for i in range(60, 80)} == {f"{long} Guide."}
    assert (got[80], got[90]) == (f"{long} Lone.", "Some more words than there.")


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = [list(map(float, v)) for v in rng.standard_normal((900, 12)) * rng.random((900, 1))] + [[1.0] * 12] * 300
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12, [1.0]]
    df = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    params = neighbours.SearchParams(cell_rows=100, leaf_rows=16, certainty=0.99)
    got: dict[int, list[int]] = {}
    for r in neighbours.nearest(df, "vec_id % 20 = 0", 10, params).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    table, hits = np.array(vectors), 0
    for q in range(0, 1200, 20):
        scores = np.round(table @ table[q], 12)
        scores[q] = -np.inf
        hits += len(set(got[q]) & set(np.lexsort((np.arange(1200), -scores))[:10].tolist()))
    assert len(got) == 60 and hits >= 0.9 * 600
    assert neighbours.nearest(df.limit(0), "vec_id % 20 = 0").count() == 0


@pytest.mark.parametrize("factor", [1e-7, 1e7])
def test_nearest_vectors_of_any_length(spark, factor):
    table = np.random.default_rng(8).standard_normal((600, 10)) * factor
    table[300:330] = table[7]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<double>")
    params = neighbours.SearchParams(cell_rows=100, leaf_rows=16, query_rows=1, certainty=0.99)
    rows = neighbours.nearest(df, "vec_id % 20 = 0", 10, params).orderBy("query_id", "rank").collect()
    hits = 0
    for q in range(0, 600, 20):
        mine = [r for r in rows if r.query_id == q]
        scores = np.array([math.fsum(a * b for a, b in zip(table[q], v, strict=True)) for v in table])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert np.allclose([r.score for r in mine], scores[[r.vec_id for r in mine]], rtol=1e-9, atol=1e-12 * factor**2)
        assert [r.vec_id for r in mine] == sorted((r.vec_id for r in mine), key=lambda i: (-scores[i], i))
        scores[q] = -np.inf
        hits += len({r.vec_id for r in mine} & set(np.lexsort((np.arange(600), -scores))[:10].tolist()))
    assert hits >= 0.9 * 300


def test_fixed_personal_data_patterns_equal_plain_regular_expressions():
    # Made-up addresses and numbers.
    rng = random.Random(7)
    parts = ["@", "a", ".", "-", "+", "1", "22", "255", "300", " ", "é", "x@y.z", "4111111111111111", "(", ")", "_", "1.2.3.4"]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 16)))
        got = personal_data.base_spans(text)
        assert [s[1:] for s in got if s[0] == 0] == [m.span() for m in email.finditer(text)]
        assert [s[1:] for s in got if s[0] == 3] == [m.span() for m in phone.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]


def test_added_spans_keep_the_fixed_ones(spark):
    rows = [(i, f"reach me at jo{i}.x@mail.example or phone +1 (212) 555-{1000 + i} today, card 4111111111111111 or 10.0.0.{i % 250}") for i in range(600)]
    rows += [(1000, "my phone is (212) 555-0199 now"), (None, None), (1001, "")]
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all({tuple(s) for s in r.base} <= {tuple(s) for s in r.spans} for r in got.values())
    assert [s.kind for s in got[5].base] == ["email", "phone", "card", "ip"]
    assert [tuple(s) for s in got[1000].spans] == [("phone", 12, 26)]
    assert got[None].spans == got[1001].spans == []


def test_common_national_numbers_are_found(spark):
    # Made-up numbers; most are written in a way that the fixed patterns miss.
    rows = [(i, f"ask for +1 743 555 {1000 + i} today") for i in range(60)]
    rows += [(i, f"ask for 743-555-{1000 + i} today") for i in range(60, 600)]
    rows += [(i, f"it came on 2024-0{i % 9 + 1}-1{i % 10} 10:30 with order 743-555-{1000 + i}") for i in range(600, 700)]
    rows += [(700, "the key is e3b3ed3cc8548923d6 and a7435553824f")]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i] == [("phone", 8, 20)] for i in range(60, 600))
    assert all(got[i] == [] for i in range(600, 701))


def test_the_span_model_learns_from_every_document(spark):
    # Made-up numbers; the only documents with examples are few among very many.
    rows = spark.range(12000).selectExpr("id AS doc_id", "CASE WHEN id % 400 < 2 THEN concat('ask for +1 743 555 ', 1000 + id % 9000, ' today') ELSE 'nothing' END AS text")
    whole, telling = (personal_data.fit_span_model(d) for d in (rows, rows.where("text <> 'nothing'")))
    assert whole.thresholds == telling.thresholds and np.array_equal(whole.trees.leaves, telling.trees.leaves)


def test_every_rewritten_form_is_a_candidate():
    # Made-up addresses and numbers.
    for kind, found in ((0, "jo.x@mail.example"), (1, "10.0.0.5"), (1, "192.168.100.200"), (2, "4111111111111111"), (2, "378282246310005"), (3, "+1 743 555 3824")):
        for turn in range(6):
            other, real = personal_data._rewritten(kind, found, turn)
            for written in (other, other.upper()) if real else ():
                assert (kind, 4, 4 + len(written)) in personal_data.candidates(f"see {written}, thanks", [])
    two = "743-555-3824 / 743-555-3825"
    assert {(3, 0, 12), (3, 15, 27)} <= set(personal_data.candidates(two, []))


def test_spaced_card_and_address_are_found(spark):
    # Made-up numbers.
    rows = [(i, f"paid by card 4111111111111111 from host 10.{i % 9}.0.{i % 250} by jo{i}@mail.example") for i in range(600)]
    rows += [(1000, "paid by card 4111 - 1111 - 1111 - 1111 today"), (1001, "came from host 10 . 0 . 0 . 5 today"), (1002, "by jo.x (AT) mail.example")]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1000], got[1001], got[1002]) == ([("card", 13, 38)], [("ip", 15, 29)], [("email", 3, 25)])


def test_pipeline_runs_over_a_folder(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = corpus_pipeline.run(spark, folder)
    assert rows.columns == ["doc_id", "ids"] and rows.count() > 50


def _plain_spans(text):
    """The fixed patterns as plain regular expressions."""

    def luhn(digits):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    def digits(match):
        return re.sub("[^0-9]", "", match[0])

    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    found += [(2, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return sorted(found, key=lambda s: (s[1], s[0]))


def test_all_fixed_patterns_equal_plain_regular_expressions():
    rng = random.Random(11)
    parts = ["0", "1", "25", "255", "256", "0009", ".", ".", "-", " ", "+", "(", "@", "a", "4111111111111111", "\n", "٣"]
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 24)))
        assert personal_data.base_spans(text) == _plain_spans(text), text


def test_personal_data_in_endless_runs(spark):
    model = personal_data.fit_span_model(spark.createDataFrame([(i, f"Write to a{i}@b.org or call +49 30 12345{i % 10}67.") for i in range(60)], "doc_id long, text string"))
    runs = ["1." * 2 + "9" * 5000 + ".1 1.2.3." + "0" * 5000 + "4", "7" * 10**6, "a" * 10**6 + " @ ", "at-" * 300000, "1.2.3.4 555-010-9999 " * 20000, "a@b" * 200000, "+1 " * 300000]
    start = time.monotonic()
    for text in runs:
        base = personal_data.base_spans(text)
        model.extra(text, base)
    assert personal_data.base_spans(runs[0]) == [(1, 5007, 5007 + 5007)]
    assert time.monotonic() - start < 90


def test_mix_does_not_depend_on_the_order_of_rows(spark):
    rng = random.Random(12)
    # Documents of one size share many finish times; some ids stand on two texts.
    rows = [(i % 900, "w " * rng.choice([4, 4, 4, 8]) + str(i % 901), rng.choice("aabbc"), 1) for i in range(1000)]
    results = []
    for turn in range(3):
        docs = spark.createDataFrame(rng.sample(rows, len(rows)), "doc_id long, text string, source string, mixed_copies int").repartition(2 + turn)
        weights = mixing.cycled_weights(docs, (5.0, 2.0, 1.0))
        results.append(sorted((r.doc_id, r.source, r.size, r.taken) for r in mixing.mix_sources(docs, weights).collect()))
    assert results[0] == results[1] == results[2]
    assert set(mixing.mixed_documents(docs, weights).columns) == set(docs.columns)


def test_quality_with_a_clashing_column(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "s", "en", True) for i in range(20)], "doc_id long, text string, source string, lang string, good boolean")
    labels = spark.createDataFrame([(i, i % 2 == 0) for i in range(20)], "doc_id long, good boolean")
    assert quality.score_quality(docs, labels, F.col("source"), F.col("lang")).count() == 20
