"""Ranked search over an index of the documents: the best matches of every query.

The index consists of segments, each built by one task from the documents it reads; no text is
shuffled. A segment holds a posting list for each of its terms: the documents with the term and how
often it occurs in them. Lists are cut into blocks of neighbouring documents that keep their own
highest frequency and shortest length, which bounds the score of everything in the block.

A search walks the segments with Block-Max MaxScore. The query's lists are ordered by the most they
can add to a score. As soon as the weakest lists together cannot lift a document into the current
best ones, they stop proposing documents: only the other, essential lists are read whole. Their
documents are looked up in the weaker lists, and a block is opened only if its maximum could still
make one of them win. Every task keeps one heap per query for all its segments; the heaps are merged.

A document's score for a query is the sum over the query's terms of

    weight * (1000000000 * tf div (1000 * tf + 8 * m)),    weight = floor(1000 * ln((2N + 2) / (2df + 1)))

with m = 25 + (75 * n * N) div L: n terms in the document, L in all N documents that have terms.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orebody.llm.text import free_name, utf8
from orebody.session import stage, staged_rows

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
# Documents of a block, and the most a segment holds: documents, and terms with repeats. A longer
# document has a segment of its own.
BLOCK_DOCS = 128
SEGMENT_DOCS = 65_536
SEGMENT_TERMS = 3_000_000
# Bytes of query text that are searched for in one pass.
QUERY_BYTES = 1 << 25
# Documents that are scored first, to have a score that others must beat.
_PROBES = 64

_INDEX = (
    "documents long, terms long, names binary, name_ends binary, ids binary, known binary, lengths binary, "
    "starts binary, gaps binary, times binary, block_starts binary, firsts binary, most binary, least binary"
)
_KINDS = {
    "name_ends": np.int64, "ids": np.int64, "known": np.bool_, "lengths": np.int64, "starts": np.int64,
    "gaps": np.uint16, "times": np.int32, "block_starts": np.int64, "firsts": np.uint16, "most": np.int32, "least": np.int64,
}


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a text in order, A-Z in lower case."""
    return text.translate(_TERM_BYTES).split() if text else []


def _segment(numbers: dict[bytes, int], found: list[tuple[np.ndarray, np.ndarray]], ids: list) -> dict:
    """The posting lists of some documents as arrays, terms in byte order.

    ``numbers`` numbers the terms; ``found`` has the numbers of each document's terms and how often
    they occur in it.
    """
    names = sorted(numbers)
    order = np.empty(len(names), np.int64)
    order[[numbers[name] for name in names]] = np.arange(len(names))
    lengths = np.array([times.sum() for _, times in found])
    place = np.repeat(np.arange(len(found)), [len(times) for _, times in found])
    codes = order[np.concatenate([terms for terms, _ in found])] * SEGMENT_DOCS + place
    by_term = np.argsort(codes)
    term, place = np.divmod(codes[by_term], SEGMENT_DOCS)
    times = np.concatenate([times for _, times in found])[by_term]
    starts = np.searchsorted(term, np.arange(len(names) + 1))
    sizes = np.diff(starts)
    blocks = -(-sizes // BLOCK_DOCS)
    block_starts = np.concatenate(([0], np.cumsum(blocks)))
    within = np.arange(block_starts[-1]) - np.repeat(block_starts[:-1], blocks)
    first = np.repeat(starts[:-1], blocks) + within * BLOCK_DOCS
    gaps = np.diff(place, prepend=0)
    gaps[starts[:-1]] = place[starts[:-1]]
    return {
        "documents": int((lengths > 0).sum()), "terms": int(lengths.sum()), "names": b"".join(names),
        "name_ends": np.cumsum([len(n) for n in names]), "ids": np.array([i or 0 for i in ids]),
        "known": np.array([i is not None for i in ids]), "lengths": lengths, "starts": starts, "gaps": gaps, "times": times,
        "block_starts": block_starts, "firsts": place[first], "most": np.maximum.reduceat(times, first), "least": np.minimum.reduceat(lengths[place], first),
    }


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per segment. Every document with a term is in exactly one; ids are whole numbers or null."""

    def packed(held: tuple) -> pa.RecordBatch:
        values = _segment(*held)
        return pa.RecordBatch.from_pylist([
            {k: v.astype(_KINDS[k]).tobytes() if k in _KINDS else v for k, v in values.items()}
        ])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, found, ids, size = defaultdict(count().__next__), [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                terms = terms_of(text.as_py())
                if not terms:
                    continue
                if found and (size + len(terms) > SEGMENT_TERMS or len(found) == SEGMENT_DOCS):
                    yield packed((numbers, found, ids))
                    numbers, found, ids, size = defaultdict(count().__next__), [], [], 0
                times = Counter(terms)
                found.append((
                    np.fromiter(map(numbers.__getitem__, times), np.int32, len(times)), np.fromiter(times.values(), np.int64, len(times))
                ))
                ids.append(doc)
                size += len(terms)
        if found:
            yield packed((numbers, found, ids))

    return docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), utf8(text_column).alias("text")).mapInArrow(build, _INDEX)


class _Terms:
    """The sorted terms of a segment."""

    def __init__(self, row: dict):
        self.names, self.ends = row["names"], np.frombuffer(row["name_ends"], np.int64)

    def find(self, term: bytes) -> int | None:
        low, high = 0, len(self.ends)
        while low < high:
            middle = (low + high) // 2
            name = self.names[self.ends[middle - 1] if middle else 0 : self.ends[middle]]
            if name == term:
                return middle
            low, high = (middle + 1, high) if name < term else (low, middle)
        return None


def _as_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def _document_counts(index: DataFrame, terms: list[bytes]) -> np.ndarray:
    """How many documents hold each of some terms."""
    shared = index.sparkSession.sparkContext.broadcast(terms)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for row in _as_rows(batches):
            listed, sizes = _Terms(row), np.diff(np.frombuffer(row["starts"], np.int64))
            for i, term in enumerate(shared.value):
                at = listed.find(term)
                if at is not None:
                    total[i] += sizes[at]
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    parts = index.select("names", "name_ends", "starts").mapInArrow(counted, "term long, n long")
    out = np.zeros(len(terms), np.int64)
    for row in parts.groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row["term"]] = row["n"]
    return out


@dataclass
class _List:
    """A query term's postings in a segment."""

    at: int
    weight: int
    bound: int  # the most the term adds to a score


class _Segment:
    """A segment while queries are run over it. Lists that were read whole are kept for later queries."""

    def __init__(self, row: dict, documents: int, terms: int):
        for name, kind in _KINDS.items():
            setattr(self, name, np.frombuffer(row[name], kind))
        self.listed = _Terms(row)
        self.documents, self.terms = documents, terms
        self.m = self._length_weight(self.lengths)
        self.read = {}

    def _length_weight(self, n: np.ndarray) -> np.ndarray:
        return 25 + 75 * n * self.documents // self.terms

    def _impact(self, times: np.ndarray, m: np.ndarray) -> np.ndarray:
        times = times.astype(np.int64)
        return 1_000_000_000 * times // (1000 * times + 8 * m)

    def postings(self, term: bytes, weight: int) -> _List | None:
        at = self.listed.find(term)
        if at is None:
            return None
        return _List(at, weight, weight * int(self.block_bounds(at).max()))

    def block_bounds(self, at: int) -> np.ndarray:
        blocks = slice(self.block_starts[at], self.block_starts[at + 1])
        return self._impact(self.most[blocks], self._length_weight(self.least[blocks]))

    def whole(self, at: int) -> tuple[np.ndarray, np.ndarray]:
        if at not in self.read:
            rows = slice(self.starts[at], self.starts[at + 1])
            places = np.cumsum(self.gaps[rows], dtype=np.int64)
            self.read[at] = places, self._impact(self.times[rows], self.m[places])
        return self.read[at]

    def look_up(self, part: _List, docs: np.ndarray, scores: np.ndarray, later: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores with one more list, and the documents that can still reach ``wanted`` (``later``: what other lists add at most)."""
        start, end = self.starts[part.at], self.starts[part.at + 1]
        firsts = self.firsts[self.block_starts[part.at] : self.block_starts[part.at + 1]]
        block = np.searchsorted(firsts, docs, "right") - 1
        most = np.where(block >= 0, self.block_bounds(part.at)[block] * part.weight, 0)
        open_ = scores + most + later >= wanted
        docs, scores, block = docs[open_], scores[open_], block[open_]
        blocks = np.unique(block[block >= 0])
        if not len(blocks):
            return docs, scores
        if part.at in self.read:
            places, impact = self.read[part.at]
        else:
            rows = start + blocks[:, None] * BLOCK_DOCS + np.arange(BLOCK_DOCS)
            inside = rows < end
            gaps = self.gaps[np.minimum(rows, end - 1)].astype(np.int64)
            gaps[:, 0] = firsts[blocks]
            places = gaps.cumsum(1)[inside]
            impact = self._impact(self.times[rows[inside]], self.m[places])
        at = np.minimum(np.searchsorted(places, docs), len(places) - 1)
        hit = np.flatnonzero(places[at] == docs)
        scores[hit] += part.weight * impact[at[hit]]
        return docs, scores


def _best(ids: np.ndarray, known: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores; equal ones by ascending id, null ids last."""
    return np.lexsort((ids, ~known, -scores))[:k]


def _search_segment(segment: _Segment, query: list[tuple[bytes, int]], held: tuple, k: int) -> tuple:
    """``held`` (ids, known, scores of the best so far) with what the segment adds."""
    lists = [found for term, weight in query if weight > 0 and (found := segment.postings(term, weight))]
    if not lists:
        return held
    lists.sort(key=lambda p: -p.bound)
    later = np.append(np.cumsum([p.bound for p in lists][::-1])[::-1], 0).tolist()
    wanted = int(held[2][-1]) if len(held[2]) == k else 1
    if later[0] < wanted:
        return held
    # The documents in which the strongest term counts most give a first score to beat.
    docs, impact = segment.whole(lists[0].at)
    if len(docs) > _PROBES:
        probe = np.argpartition(-impact, _PROBES)[:_PROBES]
        probed, scores = docs[probe], impact[probe] * lists[0].weight
        for i, part in enumerate(lists[1:], 2):
            probed, scores = segment.look_up(part, probed, scores, later[i], 0)
        if len(scores) >= k:
            wanted = max(wanted, int(np.partition(scores, -k)[-k]))
    # Documents in none of the first lists cannot reach the wanted score.
    essential = next(i for i, rest in enumerate(later) if rest < wanted)
    total = np.zeros(len(segment.lengths), np.int64)
    for part in lists[:essential]:
        docs, impact = segment.whole(part.at)
        total[docs] += impact * part.weight
    docs = np.flatnonzero((total > 0) & (total + later[essential] >= wanted))
    scores = total[docs]
    for i, part in enumerate(lists[essential:], essential + 1):
        docs, scores = segment.look_up(part, docs, scores, later[i], wanted)
    enough = scores >= wanted
    docs, scores = docs[enough], scores[enough]
    both = tuple(np.concatenate(pair) for pair in zip(held, (segment.ids[docs], segment.known[docs], scores)))
    best = _best(*both, k)
    return tuple(part[best] for part in both)


def _search(index: DataFrame, queries: dict[int, list[bytes]], k: int) -> DataFrame:
    """``query`` (a key of ``queries``), ``doc``, ``score``: every task's best documents of each query."""
    totals = index.agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).first()
    documents, terms = totals["documents"] or 0, totals["terms"] or 0
    names = sorted({t for q in queries.values() for t in q})
    counts = dict(zip(names, _document_counts(index, names).tolist()))
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in counts.items() if n}
    weighted = [[(t, times * weight[t]) for t, times in Counter(q).items() if t in weight] for q in queries.values()]
    shared = index.sparkSession.sparkContext.broadcast((np.array(list(queries), np.int64), weighted))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = (np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64))
        keys, asked = shared.value
        heaps = [none] * len(keys)
        for row in _as_rows(batches):
            segment = _Segment(row, documents, terms)
            heaps = [_search_segment(segment, query, held, k) for query, held in zip(asked, heaps)]
        places = np.repeat(keys, [len(h[0]) for h in heaps])
        ids, known, scores = (np.concatenate([h[i] for h in heaps]) if heaps else none[i] for i in range(3))
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(ids, mask=~known), pa.array(scores)], ["query", "doc", "score"])

    return index.mapInArrow(searched, "query long, doc long, score long")


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    query_id: str = "item_id",
    query_text: str = "text",
    id_column: str = "doc_id",
    text_column: str = "text",
    k: int = 10,
) -> DataFrame:
    """The ``k`` highest-scoring documents of every query row: query id, ``rank``, document id, ``score``.

    Only scores above 0 count; equal scores rank by ascending document id, null ids last. Repeated
    documents rank each for itself, repeated queries get their results again. Null texts and those
    without terms match nothing and find nothing. Very long texts are indexed whole.

    Queries are searched for in passes of at most ``QUERY_BYTES`` of text (one longer query has a pass
    of its own), so tasks never get more of them at once.
    """
    row = free_name([query_id, id_column, "rank", "score"], "row")
    asked = stage(queries.select(F.col(f"`{query_id}`"), utf8(query_text).alias("asked")), reliable=True)
    asked = asked.select(F.monotonically_increasing_id().alias(row), F.col(f"`{query_id}`"), "asked")
    size = asked.agg(F.sum(F.length("asked"))).first()[0] or 0
    passes = size // QUERY_BYTES + 1
    with staged_rows(build_index(docs, id_column, text_column)) as index:
        found = None
        for i in range(passes):
            part = asked.where(F.pmod(F.xxhash64(row), F.lit(passes)) == i).select(row, "asked").toArrow()
            heaps = _search(index, dict(zip(part[row].to_pylist(), map(terms_of, part["asked"].to_pylist()))), k)
            found = found.unionByName(heaps) if found else heaps
        by = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc").asc_nulls_last())
        best = stage(found.withColumn("rank", F.row_number().over(by)).where(F.col("rank") <= k), reliable=True)
    return best.join(asked.drop("asked"), F.col("query") == F.col(row)).select(
        query_id, "rank", F.col("doc").alias(id_column), "score"
    )
