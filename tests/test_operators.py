"""Table operators on hand-built rows, checked against direct formulations."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orebody.operators import (
    absolute_amounts,
    check_no_clash,
    count_distinct_rows,
    dedupe_by_key,
    drop_blank_sets,
    drop_incomplete,
    enrich_left,
    enrich_right,
    expand_universe,
    fill_numeric,
    first_per_key,
    flatten_struct,
    join_counted,
    normalize_decimals,
    preview,
    quarterly_only,
    rollup_sets,
    universe_right,
)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_normalize_decimals_types_and_rounding(spark):
    df = spark.createDataFrame(
        [(Decimal("16777217"), Decimal("1.25"), "x")], "a decimal(18,0), b decimal(18,2), c string"
    )
    out = normalize_decimals(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["float", "double", "string"]
    assert out.columns == ["a", "b", "c"]
    assert tuple(out.first()) == (16777216.0, 1.25, "x")
    assert normalize_decimals(df, exact=True).schema == df.schema


def test_quarterly_only_is_pushed_to_the_scan(spark, tmp_path):
    path = str(tmp_path / "f.parquet")
    spark.createDataFrame([("2022Q1", 1), ("2022FY", 2)], "Period string, v int").write.parquet(path)
    plan = quarterly_only(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(Period,Q1)" in plan


def test_drop_blank_sets(spark):
    df = spark.createDataFrame(
        [(1, [""]), (2, []), (3, [" "]), (4, ["", "WA"]), (5, None)], "i int, a array<string>"
    )
    assert [r.i for r in drop_blank_sets(df, "a").orderBy("i").collect()] == [2, 3, 4, 5]


def test_first_per_key_drops_null_keys_and_keeps_null_values(spark):
    df = spark.createDataFrame([(1, "A", None), (2, "A", 5.0), (3, None, 7.0)], "id long, k string, v double")
    assert _sorted(first_per_key(df, "k", ["id"], ["v"])) == [("A", None)]
    complete = drop_incomplete(df, ["k", "v"])
    assert _sorted(first_per_key(complete, "k", ["id"], ["v"])) == [("A", 5.0)]


def test_first_per_key_breaks_ties_on_picked_columns(spark):
    df = spark.createDataFrame(
        [(1, "A", "b", "x"), (1, "A", None, "z"), (1, "A", "a", "y"), (2, "A", None, None)],
        "id long, k string, s string, n string",
    )
    assert _sorted(first_per_key(df, "k", ["id"], ["s", "n"])) == [("A", None, "z")]


def test_first_per_key_is_unchanged_by_partitioning(spark):
    rows = [(i, f"T{i % 7}", float(i % 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, k string, v double")
    a = _sorted(first_per_key(df, "k", ["id"], ["v"]))
    b = _sorted(first_per_key(df.repartition(13), "k", ["id"], ["v"]))
    c = _sorted(first_per_key(df.orderBy(F.desc("id")).coalesce(1), "k", ["id"], ["v"]))
    assert a == b == c
    assert len(a) == 7


def test_dedupe_by_key_treats_null_as_a_key(spark):
    df = spark.createDataFrame(
        [(3, "X", None), (1, "Y", None), (5, "X", "Ann"), (2, "Z", "Ann"), (4, "Z", "ann")],
        "id long, t string, c string",
    )
    assert _sorted(dedupe_by_key(df, ["c"], ["id"])) == [(1, "Y", None), (2, "Z", "Ann"), (4, "Z", "ann")]


def test_count_distinct_rows_counts_rows_with_nulls(spark):
    df = spark.createDataFrame([(1, "A", None), (2, "A", None), (3, None, 1.0), (4, "B", 1.0)], "id long, t string, v double")
    assert count_distinct_rows(df, ["id"]).first()[0] == 3


LOOKUP = [("A", "a1"), ("B", "b1"), ("C", "c1")]
FACTS = [(1, "A", 10.0), (2, "A", 11.0), (3, "B", None), (4, "D", 5.0), (5, None, 6.0)]


@pytest.mark.parametrize("limit", [0, 1, 100, None])
def test_expand_universe_equals_left_join_of_lookup(spark, limit):
    lookup = spark.createDataFrame(LOOKUP, "k string, name string")
    facts = spark.createDataFrame(FACTS, "id long, k string, v double")
    got = expand_universe(lookup, facts, "k", broadcast_max_rows=limit)
    want = lookup.join(facts, "k", "left")
    assert got.columns == want.columns
    assert _sorted(got) == _sorted(want)
    assert ("C", "c1", None, None) in _sorted(got)


@pytest.mark.parametrize("limit", [0, 1, 100, None])
def test_universe_right_equals_right_join(spark, limit):
    lookup = spark.createDataFrame(LOOKUP, "k string, name string")
    facts = spark.createDataFrame(FACTS, "id long, k string, v double")
    got = universe_right(facts, lookup, "k", broadcast_max_rows=limit)
    want = facts.join(lookup, "k", "right")
    assert got.columns == want.columns
    assert _sorted(got) == _sorted(want)


@pytest.mark.parametrize("limit", [0, 1, 100, None])
def test_enrich_left_keeps_every_fact(spark, limit):
    lookup = spark.createDataFrame(LOOKUP, "k string, name string")
    facts = spark.createDataFrame(FACTS, "id long, k string, v double")
    got = enrich_left(facts, lookup, "k", broadcast_max_rows=limit)
    assert got.count() == len(FACTS)
    assert _sorted(got) == _sorted(facts.join(lookup, "k", "left"))
    right = enrich_right(lookup, facts, "k", broadcast_max_rows=limit)
    assert right.columns == ["name", "k", "id", "v"]


def test_broadcast_only_below_the_row_limit(spark):
    lookup = spark.createDataFrame(LOOKUP, "k string, name string")
    facts = spark.createDataFrame(FACTS, "id long, k string, v double")
    small = enrich_left(facts, lookup, "k", broadcast_max_rows=100)
    assert "broadcast" in small._jdf.queryExecution().analyzed().toString().lower()
    big = enrich_left(facts, lookup, "k", broadcast_max_rows=2)
    assert "broadcast" not in big._jdf.queryExecution().analyzed().toString().lower()


def test_session_setting_caps_broadcast_lookups(spark):
    lookup = spark.createDataFrame(LOOKUP, "k string, name string")
    facts = spark.createDataFrame(FACTS, "id long, k string, v double")
    spark.conf.set("orebody.lookups.broadcastMaxRows", "2")
    try:
        plan = enrich_left(facts, lookup, "k")._jdf.queryExecution().analyzed().toString().lower()
        assert "broadcast" not in plan
    finally:
        spark.conf.unset("orebody.lookups.broadcastMaxRows")


def test_join_rejects_clashing_columns(spark):
    a = spark.createDataFrame([("A", 1)], "k string, x int")
    b = spark.createDataFrame([("A", 2)], "k string, x int")
    with pytest.raises(ValueError, match="x"):
        check_no_clash(a, b, "k")
    with pytest.raises(ValueError):
        enrich_left(a, b, "k")


def test_counted_join_equals_a_plain_one_with_a_frequent_key(spark):
    rows = spark.createDataFrame([(0 if i % 3 else i, i) for i in range(6000)] + [(None, -1), (-5, -2)], "k long, v long")
    lookup = rows.where("k >= 0").groupBy("k").agg(F.max("v").alias("top"), F.count(F.lit(1)).alias("n"))
    joined = join_counted(rows, lookup, "k", "n")
    assert joined.columns == ["k", "v", "top"]
    expected = rows.join(lookup.drop("n"), "k")
    assert sorted(joined.collect()) == sorted(expected.collect())
    assert join_counted(rows, lookup.where("k = 0"), "k", "n").count() == 4001
    assert join_counted(rows, lookup.limit(0), "k", "n").count() == 0


def test_rollup_sets_ignores_order_and_repeats(spark):
    rows = [(1, "r", "WA"), (1, "r", "NT"), (1, "r", None), (1, "r", "WA"), (2, "s", None), (3, "t", "")]
    df = spark.createDataFrame(rows, "id long, g string, area string")
    a = _sorted(rollup_sets(df, {"areas": "area"}, ["id", "g"]))
    b = _sorted(rollup_sets(df.union(df).repartition(5), {"areas": "area"}, ["id", "g"]))
    assert a == b == [(1, "r", ["NT", "WA"]), (2, "s", []), (3, "t", [""])]


def test_rollup_sets_on_a_unique_key_needs_no_grouping(spark):
    rows = [(1, "r", "WA"), (2, "r", None), (3, "s", "")]
    df = spark.createDataFrame(rows, "id long, g string, area string")
    generic = _sorted(rollup_sets(df, {"areas": "area"}))
    per_row = rollup_sets(df, {"areas": "area"}, unique_key="id")
    assert _sorted(per_row) == generic
    assert "Exchange" not in per_row._jdf.queryExecution().executedPlan().toString()


def test_absolute_amounts_and_missing_columns(spark):
    df = spark.createDataFrame([(-30.0, 10.0, -1.0)], "ExplSpend double, DevProdSpend double, BankBalance double")
    out = absolute_amounts(df, ["ExplSpend", "DevProdSpend"]).first()
    assert tuple(out) == (30.0, 10.0, -1.0)
    with pytest.raises(ValueError):
        absolute_amounts(df, ["Nope"])


def test_fill_numeric_and_preview(spark):
    df = spark.createDataFrame(
        [(3, None, None, "x"), (1, "B", 2.0, None), (2, None, None, None)], "id long, t string, v double, s string"
    )
    filled = fill_numeric(df)
    assert _sorted(filled) == [(1, "B", 2.0, None), (2, None, 0.0, None), (3, None, 0.0, "x")]
    top = preview(filled, 2, ["t", "id"]).collect()
    assert [r.id for r in top] == [2, 3]


def test_flatten_struct(spark):
    nested = spark.createDataFrame([(1, "a", None)], "id int, x string, y string").selectExpr("id", "named_struct('p', x, 'q', y) AS s")
    assert flatten_struct(nested, "s").columns == ["p", "q"]


def test_decoded_rows_follow_the_event_schema(spark):
    from orebody.schemas import EVENT_FIELDS
    from orebody.streaming import stream_decode

    # Made-up messages for the test.
    log = spark.createDataFrame(
        [(bytearray(b'{"PK": 7, "Lat": "1.5", "Long": 2, "pk": "x", "Extra": 1}'),), (bytearray(b"bad"),), (None,)],
        "value binary",
    )
    rows = stream_decode(log).collect()
    assert list(rows[0].asDict()) == EVENT_FIELDS
    assert (rows[0].PK, rows[0].Lat, rows[0].Long) == ("7", None, 2.0)
    assert all(v is None for v in rows[1]) and all(v is None for v in rows[2])
