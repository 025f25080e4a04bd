"""Property tests against brute-force Python versions, on generated rows."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orebody.functions import split_commodities, split_commodities_clean, split_locations
from orebody.operators import expand_universe, first_per_key, rollup_sets

# Characters that matter to the splitting rules, plus Unicode white space and separators.
ALPHABET = st.sampled_from(list("ab ,;\t\n") + ["\x1c", "\x1f", " ", " ", "　", "\u0085", "é"])
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=12)), min_size=1, max_size=60)
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _py_locations(s):
    return re.split(r" ,|;", "None" if s is None else s)


def _py_commodities(s):
    return re.split(r", ?|;", "None" if s is None else s)


def _py_clean(s):
    if s is None:
        return None
    return [x for x in re.split(r", ?|;", s.strip()) if x != ""]


@SLOW
@given(texts=TEXTS)
def test_splitting_matches_python(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, s string")
    rows = df.select(
        "i", split_locations("s").alias("l"), split_commodities("s").alias("c"),
        split_commodities_clean("s").alias("k"),
    ).orderBy("i").collect()
    for r, s in zip(rows, texts):
        assert r.l == _py_locations(s), repr(s)
        assert r.c == _py_commodities(s), repr(s)
        assert r.k == _py_clean(s), repr(s)


KEYS = st.one_of(st.none(), st.sampled_from(["A", "B", "C", "a", "A "]))
FACTS = st.lists(st.tuples(KEYS, st.integers(-5, 5)), max_size=40)
LOOKUP = st.lists(st.sampled_from(["A", "B", "C", "D", "a"]), unique=True, max_size=5)


@SLOW
@given(facts=FACTS, lookup=LOOKUP, limit=st.sampled_from([0, 1, 1000, None]))
def test_universe_join_matches_plain_left_join(spark, facts, lookup, limit):
    f = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(facts)], "id long, k string, v int")
    lk = spark.createDataFrame([(k, k.lower() + "!") for k in lookup], "k string, tag string")
    got = sorted(map(tuple, expand_universe(lk, f, "k", broadcast_max_rows=limit).collect()), key=repr)
    want = sorted(map(tuple, lk.join(f, "k", "left").collect()), key=repr)
    assert got == want


@SLOW
@given(rows=st.lists(st.tuples(KEYS, st.integers(0, 30), st.one_of(st.none(), st.sampled_from(["x", "y", ""]))), max_size=50))
def test_first_per_key_and_rollup_match_python(spark, rows):
    df = spark.createDataFrame(rows, "k string, id int, area string")
    got = {r.k: (r.id, r.area) for r in first_per_key(df, "k", ["id"], ["id", "area"]).collect()}
    want = {}
    for k, i, a in sorted(rows, key=lambda r: (r[1], r[2] is not None, r[2] or "")):
        if k is not None and k not in want:
            want[k] = (i, a)
    assert got == want
    sets = {r.k: r.areas for r in rollup_sets(df.select("k", "area"), {"areas": "area"}).collect()}
    want_sets = {}
    for k, _, a in rows:
        want_sets.setdefault(k, set())
        if a is not None:
            want_sets[k].add(a)
    assert sets == {k: sorted(v) for k, v in want_sets.items()}


REPORT_ROWS = st.lists(
    st.tuples(
        st.sampled_from(["AA", "BB", None]),
        st.sampled_from(["2023Q1", "2023Q2", "2022FY", None]),
        st.sampled_from([1.0, 2.0]),
        st.one_of(st.none(), st.sampled_from(["", "WA", " "])),
    ),
    max_size=30,
)
