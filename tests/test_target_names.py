"""Compounds without a target and their nearest names, and targets as text."""

import random

import pytest

from linescope.functions.labels import target_label
from linescope.operators.targets import unmatched_compounds
from linescope.sources.export import _thickness_text

ZONES = "compound_key string, target_rpm double, running_seconds double"
TARGETS = "compound_key string, position long, target_rpm double"


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_nearest_names_equal_all_distances(spark):
    rng = random.Random(3)

    def word():
        return "".join(rng.choice("ab-é漢 ") for _ in range(rng.randrange(1, 7)))

    names = {word(): rng.choice([None, 1.0, 2.0]) for _ in range(80)}
    asked = sorted({word() for _ in range(60)} - {n for n, t in names.items() if t})
    zones = spark.createDataFrame([(a, None, 10.0) for a in asked] + [(asked[0], None, 5.0), ("matched", 3.0, 1.0)], ZONES)
    targets = spark.createDataFrame([(n, i, t) for i, (n, t) in enumerate(names.items())] + [("", 99, 1.0)], TARGETS)
    expected = {}
    for a in asked:
        apart = {n: _distance(a, n) for n, t in names.items() if t}
        expected[a] = (1 + (a == asked[0]), 10.0 + 5 * (a == asked[0]), min(apart.values()), sorted(n for n, d in apart.items() if d == min(apart.values())))
    for block in (1000, 7):
        assert {r.compound_key: tuple(r)[1:] for r in unmatched_compounds(zones, targets, block).collect()} == expected


def test_without_any_target(spark):
    zones = spark.createDataFrame([("hdpe50", None, 10.0)], ZONES)
    assert [tuple(r) for r in unmatched_compounds(zones, spark.createDataFrame([], TARGETS)).collect()] == [("hdpe50", 1, 10.0, None, [])]


@pytest.mark.parametrize(
    ("value", "label", "thickness"),
    [(80.0, "80", "80.0"), (41.5, "41.5", "41.5"), (0.0005, "0.0005", "0.0005"), (12345678.5, "12345678.5", "12345678.5"), (1.25e-10, "0.000000000125", "0.000000000125"),
     (-0.00012, "-0.00012", "-0.00012"), (2e7, "20000000", "20000000.0"), (None, "N/A", None)],
)
def test_numbers_print_as_plain_decimals(spark, value, label, thickness):
    df = spark.createDataFrame([(value,)], "x double")
    assert tuple(df.select(target_label(df.x), _thickness_text(df.x)).first()) == (label, thickness)
