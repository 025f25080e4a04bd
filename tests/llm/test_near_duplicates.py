"""Fingerprints, links and groups against a comparison of all pairs."""

import random

import pytest
import xxhash

from orebody.llm.components import connected_components
from orebody.llm.simhash import fingerprint_links, keep_one_per_group, near_duplicate_groups, simhash_of


def plain_fingerprint(text):
    """Bit by bit, straight from the definition."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words, word = [], ""
    for c in lowered + " ":
        if c in " \t\n\v\f\r":
            words, word = words + [word] * bool(word), ""
        else:
            word += c
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest position reachable over links of at most two bits."""
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    return group


TEXTS = [
    None, "", " \n\t", "One", "one two", "ONE two", "a b c d e", "A  b\nc d e", "é É x y z", "a b c d e f g h i j k",
    "word " * 5000, "x", "x", "É É É É",
]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_of_one_text(text):
    assert simhash_of(text.encode() if text is not None else None) == plain_fingerprint(text)


def test_groups_equal_all_pairs(spark):
    texts = TEXTS + [" ".join(random.Random(i // 3).choices("abcdefgh", k=300)) + " z" * (i % 3) for i in range(60)]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    expected = plain_groups(prints)
    assert got == {i: (f"{prints[i]:016x}", expected[i]) for i in range(len(texts))}


def test_links_connect_what_all_pairs_connect(spark):
    """Chains of fingerprints one to three bits apart, far groups, and the highest bit."""
    chance = random.Random(5)
    prints = {0, 1 << 63, (1 << 63) + 1, (1 << 64) - 1}
    for _ in range(12):
        value = chance.getrandbits(64)
        for _ in range(12):
            for bit in chance.sample(range(64), chance.choice((1, 2, 3))):
                value ^= 1 << bit
            prints.add(value)
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed + signed[:9]] + [(None,)], "print long"))
    pairs = [(r.a, r.b) for r in links.collect()]
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 2 for a, b in pairs)
    roots = {r.node: r.root for r in connected_components(links, "a", "b").collect()}
    groups = plain_groups(prints)
    for i, a in enumerate(signed):
        for j, b in enumerate(signed):
            assert (roots.get(a, a) == roots.get(b, b)) == (groups[i] == groups[j])


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 200)]
    star = [(i, 7) for i in range(8, 60)] + [(7, 7), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(path + star, "x long, y long"), "x", "y").collect()}
    assert got == {i: 100 for i in range(100, 201)} | {i: 7 for i in range(7, 60)}


def test_odd_rows(spark):
    """Null and repeated ids each keep their row; the table may be empty."""
    rows = [(None, "a b c d"), (None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (4, "p q r s"), (None, "only one here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.component_id)) for r in near_duplicate_groups(docs).collect())
    assert got == [("4", "4"), ("4", "4"), ("4", "4"), ("None", "4"), ("None", "4"), ("None", "None")]
    kept = sorted((str(r.doc_id), r.text) for r in keep_one_per_group(docs).collect())
    assert kept == [("4", "a b c d"), ("4", "p q r s"), ("None", "only one here")]
    assert keep_one_per_group(docs).columns == docs.columns
    assert near_duplicate_groups(docs.limit(0)).count() == 0 == keep_one_per_group(docs.limit(0)).count()


def test_one_row_of_each_group_stays(spark):
    rows = [(i, f"text number {i // 4} has these words", i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept_id long")
    assert sorted(r.doc_id for r in keep_one_per_group(docs).collect()) == list(range(0, 40, 4))
