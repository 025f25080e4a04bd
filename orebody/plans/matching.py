"""Rows that probably mean the same: misspelt names and tickers, and companies with the same owners."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orebody.plans.profiles import people_directory
from orebody.schemas import COMPANY_TICKER, PERSON_TICKER, PROJECT_TICKER, START_CAP_TICKER, TICKER

# The ticker column of every table that has one.
TICKER_COLUMNS = {
    "market_data": TICKER, "financials": TICKER, "projects": PROJECT_TICKER, "capital_raises": TICKER,
    "directors": PERSON_TICKER, "shareholders": PERSON_TICKER, "start_caps": START_CAP_TICKER,
}


def ticker_repairs(companies: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Tickers that match no listed company, by table, with their rows and the ticker probably meant.

    ``tables`` maps a name of ``TICKER_COLUMNS`` to its table. The suggestion differs only in case or in
    white space at the ends; there is none if several listed tickers do. Null tickers are counted too.
    """
    plain = lambda c: F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+\z", ""))
    counts = None
    for name, table in tables.items():
        part = table.groupBy(F.col(TICKER_COLUMNS[name]).alias("ticker")).agg(F.count(F.lit(1)).alias("row_count"))
        part = part.select(F.lit(name).alias("source"), "ticker", "row_count")
        counts = counts.unionByName(part) if counts else part
    listed = companies.select(F.col(COMPANY_TICKER).alias("ticker")).where("ticker is not null").distinct()
    meant = listed.groupBy(plain(F.col("ticker")).alias("plain")).agg(
        F.when(F.count(F.lit(1)) == 1, F.first("ticker")).alias("suggestion")
    )
    return (
        counts.join(listed, "ticker", "left_anti").withColumn("plain", plain(F.col("ticker"))).join(meant, "plain", "left")
        .select("source", "ticker", "row_count", "suggestion")
    )


def people_matches(people: DataFrame) -> DataFrame:
    """Pairs of names in a people directory that are one slip apart, with the companies both occur at.

    A slip is a character too many, a wrong one, or two neighbours swapped. Two such names become equal
    when one character is taken out of each or of one of them, so only names that share what is left
    are compared, wherever the slip is. Few names can share it: each has one character more.
    """
    names = people.select("person", F.array_union("director_of", "holder_of").alias("companies"))
    places = F.sequence(F.lit(1), F.length("person"))
    shorter = F.transform(places, lambda i: F.concat(F.substring("person", F.lit(1), i - 1), F.substring("person", i + 1, F.length("person"))))
    keys = names.select("person", F.explode(F.array_distinct(F.concat(F.array("person"), shorter))).alias("rest"))
    left, right = keys.select(F.col("person").alias("person_a"), "rest"), keys.select(F.col("person").alias("person_b"), "rest")
    pairs = left.join(right, "rest").where("person_a < person_b").select("person_a", "person_b").distinct()
    a, b = F.col("person_a"), F.col("person_b")
    # Names of equal length that differ at two neighbouring places, crosswise.
    at = F.aggregate(
        F.sequence(F.lit(1), F.length(a)), F.lit(0),
        lambda found, i: F.when((found == 0) & (F.substring(a, i, F.lit(1)) != F.substring(b, i, F.lit(1))), i).otherwise(found),
    )
    swapped = F.concat(F.substring(a, F.lit(1), at - 1), F.substring(a, at + 1, F.lit(1)), F.substring(a, at, F.lit(1)), F.substring(a, at + 2, F.length(a)))
    close = pairs.where((F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & (swapped == b)))
    of = lambda name, alias: names.select(F.col("person").alias(name), F.col("companies").alias(alias))
    return close.join(of("person_a", "of_a"), "person_a").join(of("person_b", "of_b"), "person_b").select(
        "person_a", "person_b", F.sort_array(F.array_intersect("of_a", "of_b")).alias("shared_companies")
    )


# Shareholder rows per block of companies, and the fewest blocks: each two blocks are compared in one group.
BLOCK_ROWS = 65_536
LEAST_BLOCKS = 8
# Pairs of companies whose shared holders are counted at a time.
PAIRS_AT_ONCE = 2_000_000
# A holder in more than one of so many lists is widespread.
WIDESPREAD = 25


def holder_overlap(shareholders: DataFrame, most: int = 5, least_shared: int = 2, least_likeness: float = 0.2) -> DataFrame:
    """For each company, the ``most`` companies whose holders are most like its own.

    Likeness is the holders two companies share over the holders of either. Every result is exact. The
    companies are dealt into blocks, and each two blocks meet in a group that counts the shared holders of
    their companies and keeps the best of each company. A holding goes only where its holder has another,
    so lists with few holders in common send little.
    """
    blocks = max(LEAST_BLOCKS, -(-shareholders.count() // BLOCK_ROWS))
    block = lambda ticker: F.pmod(F.xxhash64(ticker), F.lit(blocks)).cast("int")
    nobody = shareholders.select(PERSON_TICKER, "Contact", F.lit(None).cast("timestamp").alias("Resigned")).limit(0)
    # Selected before the explosion, so as to be worked out once per holder.
    holders = people_directory(nobody, shareholders).select(
        "person", "holder_of", F.size("holder_of").alias("spread"), F.array_distinct(F.transform("holder_of", block)).alias("met")
    )
    held = holders.select("person", "spread", "met", F.explode("holder_of").alias(TICKER))
    sized = held.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy(TICKER))).where((F.col("spread") > 1) & (F.col("size") >= least_shared))
    dealt = sized.select("person", TICKER, "size", block(F.col(TICKER)).alias("block"), F.explode("met").alias("other_block"))
    ends = F.least("block", "other_block").alias("low"), F.greatest("block", "other_block").alias("high")
    # The groups hold few bytes but much work, so their number of tasks is set here.
    groups = dealt.select(*ends, "block", "person", TICKER, "size").repartition(4 * blocks, "low", "high").groupBy("low", "high")

    def compared(rows: pa.Table) -> pa.Table:
        return _most_alike(rows, most, least_shared, least_likeness)

    found = groups.applyInArrow(compared, f"{TICKER} string, other string, shared_holders long, likeness double")
    best = Window.partitionBy(TICKER).orderBy(F.col("likeness").desc(), "other")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most).drop("place")


def _most_alike(rows: pa.Table, most: int, least_shared: int, least_likeness: float) -> pa.Table:
    """The best matches of each company of two blocks in the other one, or within a single block."""
    block = rows["block"].to_numpy()
    person = rows["person"].combine_chunks().dictionary_encode().indices.to_numpy()
    low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
    (names, sizes, *held), (other_names, other_sizes, *other_held) = (_lists(rows, person, block == end) for end in (low, high))
    if not len(names) or not len(other_names):
        # All lists of one block are too short to be alike.
        return pa.table({TICKER: names[:0], "other": names[:0], "shared_holders": np.zeros(0, np.int64), "likeness": np.zeros(0)})
    # Within one block every pair comes up both ways, else once.
    found = [[]] if low == high else [[], []]
    for first, shared in _shared_holders(*held, *other_held, len(names), len(other_names)):
        if low == high:
            itself = np.arange(len(shared))
            shared[itself, first + itself] = 0
        a, b = np.divmod(np.flatnonzero(shared >= max(least_shared, 1)), len(other_names))
        both = shared[a, b].astype(np.int64)
        a += first
        likeness = both / (sizes[a] + other_sizes[b] - both)
        alike = np.flatnonzero(likeness >= least_likeness)
        pairs = a[alike], b[alike], both[alike], likeness[alike]
        for matches, (of, other) in zip(found, ((0, 1), (1, 0))):
            matches.append(_best(pairs[of], pairs[other], *pairs[2:], most))
    tables = []
    for matches, of_names, of_others in zip(found, (names, other_names), (other_names, names)):
        of, other, both, likeness = _best(*(np.concatenate(column) for column in zip(*matches)), most)
        tables.append(pa.table({TICKER: of_names.take(pa.array(of)), "other": of_others.take(pa.array(other)), "shared_holders": both, "likeness": likeness}))
    return pa.concat_tables(tables)


def _lists(rows: pa.Table, person: np.ndarray, mine: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Of one block: its tickers by code point, the sizes of their lists, and ticker and person of each holding, as numbers."""
    coded = rows[TICKER].filter(pa.array(mine)).combine_chunks().dictionary_encode()
    order = pc.sort_indices(coded.dictionary)
    place = np.empty(len(order), np.int64)
    place[order.to_numpy()] = np.arange(len(order))
    ticker = place[coded.indices.to_numpy()]
    sizes = np.empty(len(order), np.int64)
    sizes[ticker] = rows["size"].to_numpy()[mine]
    return coded.dictionary.take(order), sizes, ticker, person[mine]


def _shared_holders(
    ticker: np.ndarray, person: np.ndarray, other_ticker: np.ndarray, other_person: np.ndarray, count: int, others: int
) -> Iterator[tuple[int, np.ndarray]]:
    """How many holders each company shares with each other one, a few companies at a time, with the first one's number.

    Most holders are looked up in the other lists. Those in many of them are counted by a matrix product,
    which takes the same time however many that are.
    """
    persons = max(person.max(), other_person.max()) + 1
    times = np.bincount(other_person, minlength=persons)
    widespread = times * WIDESPREAD > others
    column = np.cumsum(widespread) - 1
    wide = widespread[other_person]
    holds = np.zeros((column[-1] + 1, others), np.float32)
    holds[column[other_person[wide]], other_ticker[wide]] = 1
    times[widespread] = 0
    held_by = other_ticker[~wide][np.argsort(other_person[~wide])]
    begins = np.cumsum(times) - times
    order = np.argsort(ticker)
    ticker, person = ticker[order], person[order]
    step = max(1, PAIRS_AT_ONCE // max(others, len(holds)))
    for first in range(0, count, step):
        some = slice(*np.searchsorted(ticker, [first, first + step]))
        at, who = ticker[some] - first, person[some]
        size = min(step, count - first)
        wide = widespread[who]
        held = np.zeros((size, len(holds)), np.float32)
        held[at[wide], column[who[wide]]] = 1
        n = times[who]
        places = np.arange(n.sum()) + np.repeat(begins[who] - np.cumsum(n) + n, n)
        pairs = np.repeat(at * others, n) + held_by[places]
        yield first, np.bincount(pairs, minlength=size * others).reshape(size, others) + held @ holds


def _best(of: np.ndarray, other: np.ndarray, shared: np.ndarray, likeness: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """The ``most`` best matches of each company, of equal ones the first."""
    order = np.lexsort((other, -likeness, of))
    ranked = of[order]
    kept = order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < most]
    return of[kept], other[kept], shared[kept], likeness[kept]
