"""Groups, influence, matches, standings and changes against plain versions. Names and figures are made up."""

import itertools
import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from orebody import jobs
from orebody.operators.graph import connected_groups, damped_influence
from orebody.plans import matching
from orebody.plans.matching import holder_overlap, people_matches
from orebody.plans.refresh import DAILY_DOCUMENTS, daily_stores, first_publication, publish_changes
from orebody.sources.changes import DocumentStore, document_changes
from orebody.sources.tables import Tables, read_raw
from tests.helpers import data_dir


def plain_groups(rows):
    """Smallest node reachable over shared ties."""
    group = {n: n for n, _ in rows}
    for _ in group:
        for tie in {t for _, t in rows}:
            members = [n for n, t in rows if t == tie]
            least = min(group[n] for n in members)
            for n in members:
                group[n] = least
    return group


def test_groups_of_a_chain_a_hub_and_single_nodes(spark):
    chain = [(f"n{i:03}", f"t{j}") for i in range(60) for j in (i, i + 1)]
    random.Random(3).shuffle(chain)
    hub = [(f"h{i:02}", "hub") for i in range(30)] + [("h05", "more"), ("x", "more"), ("alone", "own"), ("alone", "own"), (None, "hub")]
    frame = spark.createDataFrame(chain + hub, "node string, tie string")
    got = {r.node: r.group for r in connected_groups(frame, "node", "tie").collect()}
    assert got == plain_groups([r for r in chain + hub if r[0]])
    assert connected_groups(frame.limit(0), "node", "tie").count() == 0 == damped_influence(frame.limit(0), "node", "tie").count()


def test_influence_equals_a_long_walk(spark):
    chance = random.Random(4)
    rows = sorted({(f"n{int(chance.random() ** 2 * 25)}", f"t{chance.randrange(18)}") for _ in range(90)} | {("far", "away")})
    nodes = sorted({n for n, _ in rows})
    ties = {n: [t for m, t in rows if m == n] for n in nodes}
    boards = {t: [n for n, u in rows if u == t] for _, t in rows}
    now = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(200):
        now = {
            n: 0.15 / len(nodes) + 0.85 * sum(sum(now[m] / len(ties[m]) for m in boards[t]) / len(boards[t]) for t in ties[n]) for n in nodes
        }
    got = {r.node: r.influence for r in damped_influence(spark.createDataFrame(rows, "node string, tie string"), "node", "tie").collect()}
    assert got == pytest.approx(now, rel=1e-4)
    assert sum(got.values()) == pytest.approx(1, rel=1e-4)


def slips(name):
    """Everything one slip away from a name, over a small alphabet."""
    letters = "abéx "
    cuts = [(name[:i], name[i:]) for i in range(len(name) + 1)]
    yield from (a + b[1:] for a, b in cuts if b)
    yield from (a + c + b for a, b in cuts for c in letters)
    yield from (a + c + b[1:] for a, b in cuts if b for c in letters)
    yield from (a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1)


def test_matches_equal_all_pairs(spark):
    names = {"".join(p).strip() for n in range(1, 5) for p in itertools.product("abé", repeat=n)} | {"ab ba", "ba ba", "ab  ba", "x"}
    rows = [(n, [f"T{len(n)}"], ["S"] if n < "b" else []) for n in names]
    people = spark.createDataFrame(rows, "person string, director_of array<string>, holder_of array<string>")
    got = {(r.person_a, r.person_b): r.shared_companies for r in people_matches(people).collect()}
    assert set(got) == {(a, b) for a in names for b in set(slips(a)) & names if a < b}
    assert got[("a", "aa")] == ["S"] and got[("ab", "ba")] == ["T2"]


def company_lists(companies, holders):
    """Made-up lists: some holders own nearly everything, some lists are copies, some holdings repeat."""
    chance = random.Random(8)
    lists = {}
    for i in range(companies):
        drawn = {f"holder {int(chance.random() ** 2 * holders)}" for _ in range(chance.randrange(1, 12))}
        lists[f"{chance.choice('Aaé')}{i}"] = chance.choice(list(lists.values())) if i % 9 == 8 else drawn
    return lists


def plain_overlap(lists, most, least_shared, least_likeness):
    found = set()
    for a in lists:
        alike = [(-len(lists[a] & lists[b]) / len(lists[a] | lists[b]), b, len(lists[a] & lists[b])) for b in lists if a != b]
        alike = sorted(m for m in alike if m[2] >= max(least_shared, 1) and -m[0] >= least_likeness)
        found |= {(a, b, shared, -likeness) for likeness, b, shared in alike[:most]}
    return found


@pytest.mark.parametrize("limits", [(5, 2, 0.2), (1, 0, 0.0), (50, 3, 0.3)])
def test_overlap_equals_all_pairs(spark, limits):
    lists = company_lists(150, 60)
    rows = [(t, h) for t, holders in lists.items() for h in holders] * 2 + [(None, "holder 1"), ("A0", None), ("alone", "only one")]
    found = holder_overlap(spark.createDataFrame(rows, "ASXCode string, Contact string"), *limits)
    assert sorted(map(tuple, found.collect())) == sorted(plain_overlap(lists, *limits))


def test_overlap_brings_no_companies_together_in_rows(spark):
    """A join on the holder has a row for every two companies of each: too many once holders are widespread."""
    found = holder_overlap(spark.createDataFrame([("A", "x"), ("B", "x")], "ASXCode string, Contact string"))
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_shared_holders_are_counted_a_few_companies_at_a_time(monkeypatch):
    monkeypatch.setattr(matching, "PAIRS_AT_ONCE", 200)
    lists = company_lists(90, 70)
    rows = [(0, 1, i % 2, h, t, len(holders)) for i, (t, holders) in enumerate(lists.items()) for h in sorted(holders)]
    table = pa.table(dict(zip(("low", "high", "block", "person", "ASX", "size"), map(list, zip(*rows)))))
    got = matching._most_alike(table, 90, 2, 0.2).to_pylist()
    block = {t: i % 2 for i, t in enumerate(lists)}
    want = [m for m in plain_overlap(lists, 90, 2, 0.2) if block[m[0]] != block[m[1]]]
    assert sorted(tuple(r.values()) for r in got) == sorted(want)
    one_block = table.filter(pc.equal(table["block"], 0))
    assert matching._most_alike(one_block, 90, 2, 0.2).num_rows == 0


def test_standings_are_within_a_hundredth(spark):
    base = data_dir("sf0.01")
    rows = jobs.peer_percentiles(spark, base).collect()
    history = {(r.ASX, r.Period): r for r in jobs.company_cash_history(spark, base).collect()}
    peers = {}
    for r in rows:
        peers.setdefault((r.ERP, r.Period), []).append(history[r.ASX, r.Period])
    for r in rows:
        own, others = history[r.ASX, r.Period], peers[r.ERP, r.Period]
        assert r.peers == len(others)
        for value, standing in (("BankBalance", r.cash_standing), ("ProjectSpending", r.spending_standing)):
            known = [o[value] for o in others if o[value] is not None]
            if own[value] is None:
                assert standing is None
            else:
                assert standing == pytest.approx(sum(v < own[value] for v in known) / len(known), abs=0.01)


def test_changes_of_repeated_and_null_rows(spark):
    schema = "id long, a string, b double"
    old = [(1, "x", None), (2, "x", 1.0), (2, "x", 1.0), (3, None, 2.0), (4, "gone", 0.0), (5, "x", 1.0), (5, "y", 1.0)]
    new = [(1, "x", None), (2, "x", 1.0), (3, "", 2.0), (5, "y", 1.0), (5, "x", 1.0), (6, "new", None)]
    found = document_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), "id").collect()
    assert {tuple(r) for r in found} == {(2, "update"), (3, "update"), (4, "delete"), (6, "insert")}


def test_a_store_follows_several_updates(spark, tmp_path):
    versions = [[(1, "a"), (2, "b"), (3, "c")], [(1, "a"), (2, "B"), (4, "d"), (4, "d")], [(2, "b"), (3, "c"), (4, "d")], []]
    store = DocumentStore(spark, str(tmp_path / "store"), "id")
    store.create(spark.createDataFrame(versions[0], "id long, text string"))
    for n, rows in enumerate(versions[1:], 1):
        changes = store.update(spark.createDataFrame(rows, "id long, text string"))
        listed = {r.id for r in changes.collect()}
        written = spark.read.parquet(str(tmp_path / "store" / "documents" / f"version={n}"))
        assert {r.id for r in written.collect()} <= listed
        assert sorted(map(tuple, store.read().collect())) == sorted(rows)
        assert store.version() == n


def test_changed_documents_leave_each_target_like_a_full_reload(spark, tmp_path):
    base = data_dir("sf0.001")

    def before(name):
        table = read_raw(spark, base, name)
        key = table.columns[0]
        return table.where(F.col(key) % 7 != 0) if name != "start_caps" else table

    first_publication(Tables(spark, reader=before), str(tmp_path))
    changes = publish_changes(Tables(spark, base), str(tmp_path))
    assert {r.change for r in changes.select("change").distinct().collect()} >= {"insert"}
    for name, store in daily_stores(spark, str(tmp_path)).items():
        key, build = DAILY_DOCUMENTS[name]
        assert document_changes(store.read(), build(Tables(spark, base)), key).isEmpty(), name
