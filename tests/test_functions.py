"""Column expressions on hand-built edge cases."""

import pytest

from orebody.functions import (
    is_json_object,
    is_quarterly,
    split_commodities,
    split_commodities_clean,
    split_locations,
)

# input, locations, commodities, clean commodities
SPLIT_CASES = [
    (None, ["None"], ["None"], None),
    ("", [""], [""], []),
    ("Gold, Copper;Zinc", ["Gold, Copper", "Zinc"], ["Gold", "Copper", "Zinc"], ["Gold", "Copper", "Zinc"]),
    ("Gold; Zinc", ["Gold", " Zinc"], ["Gold", " Zinc"], ["Gold", " Zinc"]),
    ("Gold,,Zinc;", ["Gold,,Zinc", ""], ["Gold", "", "Zinc", ""], ["Gold", "Zinc"]),
    (" Gold ,Zinc ", [" Gold", "Zinc "], [" Gold ", "Zinc "], ["Gold ", "Zinc"]),
    ("WA ,NT;QLD", ["WA", "NT", "QLD"], ["WA ", "NT", "QLD"], ["WA ", "NT", "QLD"]),
    ("WA, NT", ["WA, NT"], ["WA", "NT"], ["WA", "NT"]),
    ("\tGold\n", ["\tGold\n"], ["\tGold\n"], ["Gold"]),
    ("Gold;Gold", ["Gold", "Gold"], ["Gold", "Gold"], ["Gold", "Gold"]),
    (";,", ["", ","], ["", "", ""], []),
    (" Gold　", [" Gold　"], [" Gold　"], ["Gold"]),
    ("\x1cGold;Zinc\x1f", ["\x1cGold", "Zinc\x1f"], ["\x1cGold", "Zinc\x1f"], ["Gold", "Zinc"]),
    (" \t ", [" \t "], [" \t "], []),
]


def test_list_splitting(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(SPLIT_CASES)], "i int, s string")
    out = df.select(
        "i",
        split_locations("s").alias("loc"),
        split_commodities("s").alias("com"),
        split_commodities_clean("s").alias("clean"),
    ).orderBy("i").collect()
    for row, case in zip(out, SPLIT_CASES):
        assert row["loc"] == case[1], case
        assert row["com"] == case[2], case
        assert row["clean"] == case[3], case


def test_quarter_labels(spark):
    labels = ["2022Q4", "Q1 2023", "2022Q10", "2022FY", "2022Q5", "2022q1", None, "H1 2022"]
    df = spark.createDataFrame([(x,) for x in labels], "Period string")
    kept = sorted(r[0] for r in df.where(is_quarterly("Period")).collect())
    assert kept == ["2022Q10", "2022Q4", "Q1 2023"]


# Made-up message texts for the test, including deliberately broken ones.
@pytest.mark.parametrize(
    "text, expected",
    [
        ('{"PK": "a", "Lat": 1.5}', True),
        ("{}", True),
        ('{"pk": "a"}', True),
        ('{"PK": 7, "Lat": "x"}', True),
        ("[1, 2]", False),
        ("bad message", False),
        ("", False),
        (None, False),
        ("42", False),
    ],
)
def test_json_object_detection(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(is_json_object("t")).first()[0] is expected
