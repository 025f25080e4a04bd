"""Outer-join enrichment on a single key.

Every join here is a single-key equi-join in which null keys never match. They differ in which
side survives:

- ``enrich_left``: every fact row is kept and gains lookup columns (many-to-one).
- ``expand_universe``: every lookup row is kept; facts with an unknown key vanish, and a lookup
  key with no facts gets one null-padded row (one-to-many).
- ``enrich_right``: as ``enrich_left`` with the lookup columns placed first.
- ``universe_right``: as ``expand_universe`` with the fact columns placed first.
- ``join_periods``: many-to-many pairs of two fact tables sharing a key.
- ``join_counted``: an inner join for keys that may hold any part of the rows.

Lookups (one row per key) are broadcast only after counting them against a row limit;
beyond it the join falls back to a shuffle join, where adaptive execution splits skewed keys.
The kept side of a one-to-many outer join cannot be broadcast, so ``expand_universe`` is
planned as an inner join (broadcastable, skew-free) plus the lookup keys that have no facts.

``broadcast_max_rows``: ``None`` takes the session setting ``orebody.lookups.broadcastMaxRows``
or ``BROADCAST_MAX_ROWS``; 0 or less never broadcasts.
"""

from __future__ import annotations

import weakref
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orebody.operators._names import select_names
from orebody.session import shared_work_dir, stage

# Largest lookup, in rows and in bytes, that is shipped whole to every task. A ticker lookup
# holds one short row per listed company (thousands of rows). A session can override the rows
# with the setting below.
BROADCAST_MAX_ROWS = 500_000
BROADCAST_MAX_BYTES = 128 * 1024 * 1024
BROADCAST_MAX_ROWS_CONF = "orebody.lookups.broadcastMaxRows"
# A key with more than one in this many rows is joined without a shuffle.
FREQUENT_SHARE = 1000

# Frames that a size check returned and that are still in use: they are not checked again.
_SIZED: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def _q(name: str):
    return F.col(f"`{name}`")


def check_no_clash(left: DataFrame, right: DataFrame, key: str) -> None:
    """Fail early when both sides carry a non-key column of the same name."""
    clash = sorted((set(left.columns) & set(right.columns)) - {key})
    if clash:
        raise ValueError(f"both join sides carry columns {clash}; rename or drop them first")


def sized_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Compute ``df`` once and mark it for broadcast if it is small.

    The rows are written to the shared checkpoint folder and measured there. A frame within the
    limits of rows and bytes is marked for broadcast; a larger one is returned unmarked, still
    computed only once, and Spark plans a shuffle join. Written rows belong to the returned frame
    alone: no other query picks them up, and a later call reads the sources anew. A frame
    that an earlier check returned is returned as it is.
    """
    return sized_broadcasts([df], max_rows)[0]


def _size(df: DataFrame, place: int) -> DataFrame:
    """Rows and bytes of one frame: text by its length, other values by eight bytes."""
    width = reduce(
        lambda a, b: a + b,
        [F.coalesce(F.octet_length(_q(c)), F.lit(0)) if t == "string" else F.lit(8) for c, t in df.dtypes],
        F.lit(16),
    )
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum(width.cast("long")).alias("bytes")).withColumn("place", F.lit(place))


def sized_broadcasts(dfs: list[DataFrame], max_rows: int | None = None) -> list[DataFrame]:
    """``sized_broadcast`` for several frames, computed side by side and measured in one job.

    Without ``max_rows`` the limit is the session setting ``orebody.lookups.broadcastMaxRows``,
    else ``BROADCAST_MAX_ROWS``; a limit of 0 or less turns broadcasting off.
    """
    if not dfs:
        return []
    if max_rows is None:
        configured = dfs[0].sparkSession.conf.get(BROADCAST_MAX_ROWS_CONF, None)
        max_rows = int(configured) if configured else BROADCAST_MAX_ROWS
    todo = [i for i, df in enumerate(dfs) if df not in _SIZED]
    if max_rows <= 0 or not todo:
        return list(dfs)
    shared_work_dir(dfs[0].sparkSession)
    with ThreadPoolExecutor(len(todo)) as pool:
        staged = dict(zip(todo, pool.map(lambda i: stage(dfs[i], reliable=True), todo)))
    sizes = reduce(DataFrame.unionByName, [_size(df, i) for i, df in staged.items()]).collect()
    out = list(dfs)
    for row in sizes:
        df = staged[row["place"]]
        small = row["rows"] <= max_rows and (row["bytes"] or 0) <= BROADCAST_MAX_BYTES
        out[row["place"]] = F.broadcast(df) if small else df
        _SIZED.add(out[row["place"]])
    return out


def _maybe_broadcast(lookup: DataFrame, max_rows: int | None) -> DataFrame:
    return lookup if max_rows is not None and max_rows <= 0 else sized_broadcast(lookup, max_rows)


def enrich_left(
    facts: DataFrame, lookup: DataFrame, key: str, broadcast_max_rows: int | None = None
) -> DataFrame:
    """Keep every fact row and add the lookup's columns (null when no key matches).

    Columns: key, fact columns, lookup columns.
    """
    check_no_clash(facts, lookup, key)
    return facts.join(_maybe_broadcast(lookup, broadcast_max_rows), key, "left")


def enrich_right(
    lookup: DataFrame, facts: DataFrame, key: str, broadcast_max_rows: int | None = None
) -> DataFrame:
    """Keep every fact row; lookup columns first, then the key, then the fact columns."""
    check_no_clash(facts, lookup, key)
    joined = facts.join(_maybe_broadcast(lookup, broadcast_max_rows), key, "left")
    lookup_cols = [c for c in lookup.columns if c != key]
    fact_cols = [c for c in facts.columns if c != key]
    return select_names(joined, lookup_cols + [key] + fact_cols)


def expand_universe(
    lookup: DataFrame, facts: DataFrame, key: str, broadcast_max_rows: int | None = None
) -> DataFrame:
    """Keep every lookup row: one row per matching fact, or one null-padded row when none.

    Facts whose key is null or unknown vanish. Columns: key, lookup columns, fact columns.
    Equivalent to ``lookup.join(facts, key, "left")`` but planned as
    ``facts ⋈ lookup`` (the lookup broadcast when small, so facts never shuffle) unioned with
    the lookup rows whose key has no facts, found against the distinct fact keys (a
    map-side-combined aggregate, immune to a hot key).
    """
    check_no_clash(lookup, facts, key)
    lookup_cols = [c for c in lookup.columns if c != key]
    fact_cols = [c for c in facts.columns if c != key]
    small = _maybe_broadcast(lookup, broadcast_max_rows)
    matched = select_names(facts.join(small, key, "inner"), [key] + lookup_cols + fact_cols)
    fact_keys = select_names(facts, [key]).where(_q(key).isNotNull()).distinct()
    unmatched = small.join(fact_keys, key, "left_anti")
    # The missing fact columns of the unmatched lookup rows are filled with typed nulls.
    return matched.unionByName(unmatched, allowMissingColumns=True)


def universe_right(
    facts: DataFrame, lookup: DataFrame, key: str, broadcast_max_rows: int | None = None
) -> DataFrame:
    """Mirror of ``expand_universe``: the lookup is kept and gives the key.

    Columns: key, fact columns, lookup columns.
    """
    expanded = expand_universe(lookup, facts, key, broadcast_max_rows)
    fact_cols = [c for c in facts.columns if c != key]
    lookup_cols = [c for c in lookup.columns if c != key]
    return select_names(expanded, [key] + fact_cols + lookup_cols)


def join_periods(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Every pair of a left row and a right row with the same non-null key.

    A many-to-many equi-join: shrink both inputs (filters, projections, de-duplication)
    before calling it. On a shuffle join adaptive execution splits a hot key on both sides.
    """
    check_no_clash(left, right, key)
    return left.join(right, key, "inner")


def join_counted(rows: DataFrame, lookup: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join of ``rows`` with a lookup that holds one row per key and, in ``count``, the key's rows.

    Few keys may hold most of the rows. Those with more than one row in ``FREQUENT_SHARE`` are fewer than
    that number however long the table is, so their lookup rows are broadcast and their rows stay where
    they are; only the others are shuffled. The lookup is read several times: stage a costly one first.
    Columns: key, other columns of ``rows``, lookup columns without ``count``.
    """
    check_no_clash(rows, lookup, key)
    total = lookup.agg(F.sum(_q(count))).first()[0] or 0
    frequent = _q(count) * FREQUENT_SHARE > total
    often, seldom = lookup.where(frequent).drop(count), lookup.where(~frequent).drop(count)
    others = rows.join(F.broadcast(often.select(_q(key))), key, "left_anti")
    return rows.join(F.broadcast(often), key).unionByName(others.join(seldom, key))
