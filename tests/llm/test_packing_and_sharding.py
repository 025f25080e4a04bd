"""Length buckets against an exhaustive search, whole coverage of texts, even and stable shards."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
import xxhash

from orebody.llm import length_packing
from orebody.llm.length_packing import optimal_boundaries, pack_by_length
from orebody.llm.shard_table import fill_table, place_on_shards, write_shards


def padding(histogram, bounds):
    return sum(n * (min(b for b in bounds if b >= length) - length) for length, n in histogram.items())


@pytest.mark.parametrize("seed", range(6))
def test_boundaries_pad_as_little_as_any(seed):
    chance = random.Random(seed)
    histogram = {length: chance.randint(1, 9) for length in chance.sample(range(1, 40), 8)}
    for buckets in (1, 2, 3, 12):
        found = optimal_boundaries(histogram, buckets)
        rest = sorted(histogram)[:-1]
        best = min(
            padding(histogram, [*some, max(histogram)])
            for k in range(min(buckets, len(histogram))) for some in itertools.combinations(rest, k)
        )
        assert len(found) <= buckets and padding(histogram, found) == best


def test_sequences_cover_every_text_and_fill_batches(spark):
    chance = random.Random(1)
    sizes = {i: chance.choice((0, 1, 7, 30, 31, 64, 65, 200)) for i in range(300)}
    docs = spark.createDataFrame([(i, "w " * n, 9) for i, n in sizes.items()] + [(None, None, 1), (-1, "a b", 1), (-1, "a b", 1)], "doc_id long, text string, length int")
    rows = pack_by_length(docs, max_length=64, buckets=3, batch_tokens=256).collect()
    pieces, batches = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        batches[r.bucket, r.batch].append(r.slot)
        assert r.length <= r.bucket
    for i, n in sizes.items():
        found = sorted(pieces[i])
        assert [p for p, _, _ in found] == list(range(len(found))) and sum(k for _, _, k in found) == n
        assert all(start == 64 * p for p, start, _ in found)
    assert pieces[None] == [(0, 0, 0)] and len(pieces[-1]) == 2
    for (bucket, batch), slots in batches.items():
        full = max(1, 256 // bucket)
        assert sorted(slots) == list(range(len(slots))) and len(slots) <= full
        assert len(slots) == full or (bucket, batch + 1) not in batches
    assert pack_by_length(docs.limit(0)).count() == 0


def test_kept_texts_are_whole_and_copies_numbered(spark):
    chance = random.Random(4)
    texts = {i: "".join(chance.choice(("é", "b ", "\n", " cc", "\u00a0", "\t")) for _ in range(chance.randrange(400))) for i in range(80)}
    rows = [*texts.items(), (5, texts[5]), (5, texts[5]), (None, None), (-1, ""), (-2, " "), (-3, "a b"), (-3, "c d")]
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, copy string")
    plain = pack_by_length(docs, max_length=30, buckets=3, batch_tokens=120)
    packed = pack_by_length(docs, max_length=30, buckets=3, batch_tokens=120, keep_text=True)
    assert sorted(map(repr, packed.drop("copy", "text").collect())) == sorted(map(repr, plain.collect()))
    found = defaultdict(list)
    for r in packed.collect():
        assert len(r.text.encode().split()) == r.length
        found[r.doc_id, r.copy].append((r.piece, r.text))
    joined = {key: "".join(text for _, text in sorted(pieces)) for key, pieces in found.items() if key[0] != -3}
    expected = {(i, 0): t or "" for i, t in rows if i != -3} | {(5, 1): texts[5], (5, 2): texts[5]}
    assert joined == expected and sorted(found[-3, 0]) == [(0, "a b"), (0, "c d")]
    assert pack_by_length(docs.limit(0), keep_text=True).count() == 0


def test_table_is_even_and_moves_little():
    shards = [f"s{i}" for i in range(10)]
    before, after = fill_table(shards, 10_007), fill_table(shards[:-1], 10_007)
    assert set(Counter(before).values()) == {1000, 1001}
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.1 * len(before)
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            fill_table(bad)
    with pytest.raises(ValueError):
        fill_table(shards, 100)


def test_placement_keeps_rows_and_equal_keys_together(spark, tmp_path):
    docs = spark.createDataFrame([(i % 50, "t", "old") for i in range(200)] + [(None, None, None)] * 2, "doc_id long, text string, shard string")
    placed = place_on_shards(docs, ["a", "b", "c"], table_size=101)
    rows = placed.collect()
    assert len(rows) == 202 and len({(r.doc_id, r.shard) for r in rows}) == 51
    write_shards(placed, str(tmp_path / "out"), files_per_shard=2)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 202
    assert place_on_shards(docs.limit(0), ["a"]).count() == 0


def test_batches_do_not_depend_on_the_partitions(spark):
    docs = spark.createDataFrame([(i, "word " * (i * 37 % 90)) for i in range(700)], "doc_id long, text string")
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in ("3", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append(sorted(map(tuple, length_packing.pack_by_length(docs, max_length=50, batch_tokens=400).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_table_equals_taking_turns_by_preference(spark):
    """Against whole preference lists, walked turn by turn."""
    shards, size = ["a", "b", "c", "d"], 31
    lists = []
    for name in shards:
        first, step = xxhash.xxh64_intdigest(name, 1) % size, xxhash.xxh64_intdigest(name, 2) % (size - 1) + 1
        lists.append([(first + k * step) % size for k in range(size)])
        assert sorted(lists[-1]) == list(range(size))
    owner = {}
    for turn in range(size):
        slot = next(s for s in lists[turn % len(shards)] if s not in owner)
        owner[slot] = turn % len(shards)
    assert fill_table(shards, size) == [owner[slot] for slot in range(size)]
    docs = spark.createDataFrame([(i,) for i in range(100)], "doc_id long")
    for r in place_on_shards(docs, shards, table_size=size).collect():
        assert r.shard == shards[owner[r.slot]]
