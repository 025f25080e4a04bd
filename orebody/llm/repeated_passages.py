"""Removal of passages that an earlier document already has, found with suffix arrays.

A byte goes when it lies in a string of ``min_bytes`` bytes that also starts in a document with a
smaller id; the first document keeps its copy. Steps:

1. Texts are packed, some megabytes to a row, compressed. Packs are what later steps join with.
2. Every string of ``min_bytes`` bytes is assigned to an anchor, the 16 bytes within it that have the
   smallest hash. Equal strings have equal anchors, and neighbouring strings mostly share one. Packs
   exchange the hashes of their anchors and learn which of them other packs have as well.
3. A text falls into short overlapping pieces, one per anchor. Pieces whose anchor occurs in several
   documents are dealt to groups by anchor; of equal ones in a pack only the first document's.
4. Each group sorts the suffixes that start in its pieces. Going to the previous and the next suffix
   of a smaller document in that order gives the longest match with an earlier document: the
   longest-previous-factor array. Matches of ``min_bytes`` or more return to their packs and are cut out.

A passage that very many documents share would put its surroundings, different in each of them, into
one group. A sample of the texts therefore names frequent 16-byte strings, which become anchors only
of strings that hold nothing else. The sample decides where strings meet, never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orebody.llm.text import utf8
from orebody.session import stage

ANCHOR = 16
# Text bytes of a pack (a longer text has a pack of its own), and those taken up at a time: few enough
# for the processor's cache.
PACK_BYTES = 4 << 20
_TEXT_HELD = 1 << 16
# Bytes of the anchors or pieces in a group, and suffixes sorted at a time.
GROUP_BYTES = 8 << 20
_SUFFIXES = 1 << 18
# Text sampled for frequent strings, the longest text in the sample, and the share of its documents
# from which a string is frequent.
SAMPLE_BYTES = 8 << 20
SAMPLE_LONGEST = 1 << 16
FREQUENT = 1 / 300
# Low bits of an anchor's hash that are left out when packs compare anchors.
_DROPPED = 16
# Stands for a null id: such documents come last.
_LAST = np.iinfo(np.int64).max

_PIECES = {"docs": np.int64, "texts": np.int32, "starts": np.int64, "counts": np.uint8, "places": np.uint8, "bytes": np.uint8}


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number; the last seven bytes only fill up."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def _hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A mixed 64-bit hash of two words."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed


def _window_bits(min_bytes: int) -> int:
    """Low bits that number the positions of a window."""
    return (1 << (min_bytes - ANCHOR + 1).bit_length()) - 1


def _anchored(texts: list[bytes], min_bytes: int, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """All strings of some texts by anchor: the words of the joined texts, then for every run of
    strings with one anchor the text's number, the place in the joined texts, the place in the text,
    the number of strings, how far on the anchor is, and the anchor's hash."""
    starts = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
    total = int(starts[-1])
    words = _words(np.frombuffer(b"".join(texts) + bytes(4 * min_bytes), np.uint8))
    window = min_bytes - ANCHOR + 1
    hashes = _hashes(words[: total + window], words[8 : total + window + 8])
    # Frequent strings come last; the low bits tell where in a window the smallest hash is.
    low = np.uint64(_window_bits(min_bytes))
    place = np.arange(len(hashes), dtype=np.uint64) & low
    late = frequent[hashes >> np.uint64(44)].astype(np.uint64) << np.uint64(63)
    least = ((hashes >> np.uint64(1)) | late) & ~low | place
    span = 1
    while span < window:
        step = min(span, window - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    ahead = (least[:total] - place[:total]) & low
    anchor = np.arange(total) + ahead.astype(np.int64)
    whole = np.ones(total + 1, bool)
    for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        whole[max(start, end - min_bytes + 1) : end] = False
    whole[-1] = False
    changes = np.ones(total + 1, bool)
    changes[1:-1] = (anchor[1:] != anchor[:-1]) | (whole[1:-1] != whole[:-2])
    edges = np.flatnonzero(changes)
    real = whole[edges[:-1]]
    first, count = edges[:-1][real], np.diff(edges)[real]
    text = np.searchsorted(starts, first, "right") - 1
    return words, text, first, first - starts[text], count, anchor[first] - first, hashes[anchor[first]]


def _width(min_bytes: int) -> int:
    """Bytes of the longest piece, in whole words."""
    return -(-(2 * min_bytes - ANCHOR) // 8) * 8


def _frequent_strings(docs: DataFrame, total: int) -> np.ndarray:
    """A table over the leading 20 bits of a hash: whether many sampled documents hold such a string."""
    texts = docs.where(F.length("text").between(ANCHOR, SAMPLE_LONGEST)).select("text")
    sample = texts.sample(min(1.0, SAMPLE_BYTES / max(1, total)), seed=1).toArrow()["text"].to_pylist()
    hashes = []
    for text in sample:
        words = _words(np.frombuffer(text, np.uint8))
        hashes.append(np.unique(_hashes(words[:-8], words[8:])))
    found, n = np.unique(np.concatenate(hashes or [np.zeros(0, np.uint64)]), return_counts=True)
    table = np.zeros(1 << 20, bool)
    table[found[n > max(8, FREQUENT * len(sample))] >> np.uint64(44)] = True
    return table


def _squeezed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def _expanded(data: bytes, n: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, n * np.dtype(kind).itemsize, "zstd"), kind) if n else np.zeros(0, kind)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def _packed(docs: DataFrame) -> DataFrame:
    """Packs of ``doc`` and ``text`` (binary), numbered."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            data = b"".join(texts)
            return pa.RecordBatch.from_pylist([{
                "n": len(docs), "docs": np.array(docs, np.int64).tobytes(), "ends": np.cumsum([len(t) for t in texts], dtype=np.int64).tobytes(),
                "size": len(data), "data": pa.compress(data, "zstd", asbytes=True) if data else b"",
            }], pa.schema([("n", pa.int32()), ("docs", pa.binary()), ("ends", pa.binary()), ("size", pa.int64()), ("data", pa.binary())]))

        docs, texts, size = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc)
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= PACK_BYTES:
                    yield row()
                    docs, texts, size = [], [], 0
        if docs:
            yield row()

    packs = stage(docs.select("doc", "text").mapInArrow(pack, "n int, docs binary, ends binary, size long, data binary"), reliable=True)
    return packs.withColumn("pack", F.monotonically_increasing_id())


def _texts(row: dict) -> list[bytes]:
    data = pa.decompress(row["data"], row["size"], "zstd", asbytes=True) if row["size"] else b""
    ends = np.frombuffer(row["ends"], np.int64).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def _parts(texts: list[bytes], min_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Texts a few at a time: their numbers, where the parts begin in them, and the parts.

    A long text comes in parts that overlap by less than a string, so that each string is in one.
    """
    taken, size = [], 0
    for number, text in enumerate(texts):
        for at in range(0, len(text) - min_bytes + 1, _TEXT_HELD):
            taken.append((number, at, text[at : at + _TEXT_HELD + min_bytes - 1]))
            size += len(taken[-1][2])
            if size >= _TEXT_HELD:
                yield np.array([t[0] for t in taken]), np.array([t[1] for t in taken]), [t[2] for t in taken]
                taken, size = [], 0
    if taken:
        yield np.array([t[0] for t in taken]), np.array([t[1] for t in taken]), [t[2] for t in taken]


def _shared_anchors(packs: DataFrame, min_bytes: int, groups: int, frequent) -> DataFrame:
    """``pack`` and ``anchors``: sorted hashes of its anchors that other packs have too, in several rows."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            found = [_anchored(part, min_bytes, frequent.value)[-1] for *_, part in _parts(_texts(row), min_bytes)]
            anchors = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]) >> np.uint64(_DROPPED))
            group = (anchors.astype(np.float64) * (groups / 2.0 ** (64 - _DROPPED))).astype(np.int32)
            edges = np.searchsorted(group, np.arange(groups + 1))
            held = np.flatnonzero(np.diff(edges))
            yield pa.RecordBatch.from_arrays([
                pa.array(held, pa.int32()), pa.array(np.full(len(held), row["pack"]), pa.int64()), pa.array(np.diff(edges)[held], pa.int32()),
                pa.array([_gaps(anchors[edges[g] : edges[g + 1]]) for g in held], pa.binary()),
            ], ["bucket", "pack", "n", "anchors"])

    def compared(group: pa.Table) -> pa.Table:
        lists = [_from_gaps(v.as_py(), n) for v, n in zip(group["anchors"], group["n"].to_pylist())]
        found, times = np.unique(np.concatenate(lists), return_counts=True)
        several = found[times > 1]
        kept = [values[np.isin(values, several, assume_unique=True)] for values in lists]
        return pa.table({"pack": group["pack"], "n": pa.array([len(k) for k in kept], pa.int32()), "anchors": pa.array([_gaps(k) for k in kept], pa.binary())})

    dealt = packs.select("pack", "ends", "size", "data").mapInArrow(hashed, "bucket int, pack long, n int, anchors binary")
    return dealt.groupBy("bucket").applyInArrow(compared, "pack long, n int, anchors binary").where("n > 0")


def _gaps(values: np.ndarray) -> bytes:
    """Sorted numbers as their differences, byte by byte, which compresses to a few bytes each."""
    return _squeezed(np.diff(values, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.copy())


def _from_gaps(data: bytes, n: int) -> np.ndarray:
    return np.cumsum(_expanded(data, 8 * n, np.uint8).reshape(8, n).T.copy().view("<u8").ravel(), dtype=np.uint64)


def _not_first(docs: np.ndarray, counts: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """True for pieces that equal one of an earlier document."""
    words = pieces.view("<u8")
    mixed = counts.astype(np.uint64)
    for i in range(words.shape[1]):
        mixed = _hashes(mixed, words[:, i])
    order = np.argsort(mixed)
    same = (mixed[order[1:]] == mixed[order[:-1]]) & (counts[order[1:]] == counts[order[:-1]])
    same[same] = (words[order[1:][same]] == words[order[:-1][same]]).all(1)
    first = np.flatnonzero(np.append(True, ~same))
    earliest = np.repeat(np.minimum.reduceat(docs[order], first), np.diff(np.append(first, len(order))))
    out = np.zeros(len(order), bool)
    out[order] = docs[order] > earliest
    return out


def _in_several(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """True where a key also occurs with another document."""
    if not len(keys):
        return np.zeros(0, bool)
    order = np.argsort(keys)
    first = np.flatnonzero(np.append(True, keys[order[1:]] != keys[order[:-1]]))
    by_key = docs[order]
    out = np.zeros(len(keys), bool)
    out[order] = np.repeat(np.minimum.reduceat(by_key, first) < np.maximum.reduceat(by_key, first), np.diff(np.append(first, len(order))))
    return out


def _spans(packs: np.ndarray, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> dict[int, bytes]:
    """Spans by pack: text number, start and end of each, touching ones as one."""
    if not len(packs):
        return {}
    order = np.lexsort((starts, texts, packs))
    packs, texts, starts, ends = packs[order], texts[order], starts[order], ends[order]
    new = np.ones(len(order), bool)
    new[1:] = (packs[1:] != packs[:-1]) | (texts[1:] != texts[:-1]) | (starts[1:] > ends[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(order)) - 1
    found = np.stack((texts[first], starts[first], ends[last]), 1).astype(np.int64)
    pack, at = np.unique(packs[first], return_index=True)
    return {int(p): rows.tobytes() for p, rows in zip(pack, np.split(found, at[1:]))}


def _deal(packs: DataFrame, min_bytes: int, groups: int, frequent) -> DataFrame:
    """Pieces with shared anchors, packed by group; ``gone`` holds a pack's spans that are known to go already."""
    width = _width(min_bytes)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            docs, found = np.frombuffer(row["docs"], np.int64), []
            for number, begin, part in _parts(_texts(row), min_bytes):
                words, text, first, start, count, ahead, anchor = _anchored(part, min_bytes, frequent.value)
                found.append((number[text], begin[text] + start, count, ahead, anchor, words, first))
            if not found:
                continue
            anchors = np.concatenate([f[4] for f in found])
            listed = [_from_gaps(a["anchors"], a["n"]) for a in row["shared"] or ()]
            shared = _in_several(anchors, docs[np.concatenate([f[0] for f in found])])
            if listed:
                shared |= np.isin(anchors >> np.uint64(_DROPPED), np.concatenate(listed))
            kept = np.split(shared, np.cumsum([len(f[0]) for f in found])[:-1])
            texts, starts, counts, places = (np.concatenate([f[i][k] for f, k in zip(found, kept)]) for i in range(4))
            pieces = np.concatenate([np.stack([f[5][f[6][k] + i] for i in range(0, width, 8)], 1).view(np.uint8) for f, k in zip(found, kept)])
            if not len(texts):
                continue
            pieces[np.arange(width) >= (counts + min_bytes - 1)[:, None]] = 0
            later = _not_first(docs[texts], counts, pieces)
            gone = _spans(np.zeros(later.sum()), texts[later], starts[later], (starts + counts + min_bytes - 1)[later])
            bucket = (anchors[shared] % np.uint64(groups)).astype(np.int32)
            mine = np.flatnonzero(~later)
            mine = mine[np.argsort(bucket[mine], kind="stable")]
            edges = np.append(np.flatnonzero(np.diff(bucket[mine], prepend=-1)), len(mine))
            out = [{"bucket": int(row["pack"] % groups), "pack": row["pack"], "n": 0, "gone": g} for g in gone.values()]
            values = dict(zip(_PIECES, (docs[texts], texts, starts, counts, places, pieces)))
            for a, b in zip(edges[:-1], edges[1:]):
                at = mine[a:b]
                out.append({"bucket": int(bucket[at[0]]), "pack": row["pack"], "n": len(at)} | {
                    name: _squeezed(values[name][at].astype(kind)) for name, kind in _PIECES.items()
                })
            yield pa.RecordBatch.from_pylist(out, pa.schema(
                [("bucket", pa.int32()), ("pack", pa.int64()), ("n", pa.int32()), ("gone", pa.binary()), *[(name, pa.binary()) for name in _PIECES]]
            ))

    columns = ", ".join(f"{name} binary" for name in _PIECES)
    return packs.mapInArrow(deal, f"bucket int, pack long, n int, gone binary, {columns}")


def _anchor_hashes(pieces: np.ndarray, place: np.ndarray) -> np.ndarray:
    words = _words(pieces.ravel())
    at = np.arange(len(pieces)) * pieces.shape[1] + place
    return _hashes(words[at], words[at + 8])


def suffix_order(data: np.ndarray, starts: np.ndarray, documents: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes at ``starts`` in order of their first ``depth`` bytes, and what neighbours have in common.

    Equal ones are ordered by document. The second array has the common leading bytes of each suffix
    and the one before it, ``depth`` at most (0 for the first). Needs ``depth`` bytes after every start.
    """
    words = _words(data)
    places = [*range(0, depth - 7, 8), *([depth - 8] if depth % 8 else [])]
    keys = [words[starts + p].byteswap() for p in places]
    order = np.lexsort((documents, *keys[::-1]))
    common = np.full(len(order), depth)
    common[:1] = 0
    equal = np.arange(1, len(order))
    for at, key in zip(places, keys):
        differ = key[order[equal]] ^ key[order[equal - 1]]
        found = differ != 0
        leading = sum((differ[found] < np.uint64(1 << bits)).astype(np.int64) for bits in range(8, 64, 8))
        common[equal[found]] = at + leading
        equal = equal[~found]
    return order, common


def longest_previous(documents: np.ndarray, common: np.ndarray, least: int) -> np.ndarray:
    """For suffixes in order: the longest match with a suffix of a smaller document (below ``least``: 0).

    It is found at the nearest suffix of a smaller document before or after. All suffixes look for
    theirs at once: whoever meets a document that is not smaller goes on from where that one has got to.
    """
    best = np.zeros(len(documents), np.int64)
    for way in (1, -1):
        own = documents[::way]
        match = common.copy() if way == 1 else np.append(0, common[:0:-1])
        to = np.arange(len(own)) - 1
        looking = np.flatnonzero(match >= least)
        while len(looking):
            at = to[looking]
            blocked = own[at] >= own[looking]
            looking, at = looking[blocked], at[blocked]
            shorter, further = np.minimum(match[looking], match[at]), to[at]
            match[looking], to[looking] = shorter, further
            looking = looking[shorter >= least]
        best = np.maximum(best, np.where(match >= least, match, 0)[::way])
    return best


def _repeats(group: pa.Table, min_bytes: int) -> pa.Table:
    """``pack``, ``gone``: spans of a group's pieces that an earlier document has, and those already known."""
    known = group.filter(group["gone"].is_valid()).select(["pack", "gone"])
    group = group.filter(group["gone"].is_null())
    if not len(group):
        return known
    width, n = _width(min_bytes), group["n"].to_pylist()
    doc, text, start, count, place, pieces = (
        np.concatenate([_expanded(v.as_py(), k * (width if name == "bytes" else 1), kind) for v, k in zip(group[name], n)])
        for name, kind in _PIECES.items()
    )
    pack, pieces = np.repeat(group["pack"].to_numpy(), n), pieces.reshape(-1, width)
    later = _not_first(doc, count, pieces)
    found = [(pack[later], text[later], start[later], (start + count + min_bytes - 1)[later])]
    # What is left of an anchor's pieces differs somewhere; suffixes tell how far they agree.
    anchors = _anchor_hashes(pieces, place)
    left = np.flatnonzero(~later)
    left = left[_in_several(anchors[left], doc[left])]
    left = left[np.argsort(anchors[left])]
    ends = np.append(np.flatnonzero(np.diff(anchors[left])) + 1, len(left)) if len(left) else np.zeros(0, np.int64)
    upto, at = np.append(0, np.cumsum(count[left], dtype=np.int64)), 0
    while at < len(left):
        # As many anchors at a time as fit, one at least.
        fits = ends[(ends > at) & (upto[ends] <= upto[at] + _SUFFIXES)]
        end = int(fits[-1]) if len(fits) else int(ends[ends > at][0])
        mine, at = left[at:end], end
        times = count[mine].astype(np.int64)
        row = np.repeat(np.arange(len(mine)), times)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
        order, common = suffix_order(pieces[mine].ravel(), row * width + offset, doc[mine][row], min_bytes)
        gone = order[longest_previous(doc[mine][row[order]], common, min_bytes) >= min_bytes]
        of = mine[row[gone]]
        found.append((pack[of], text[of], start[of] + offset[gone], start[of] + offset[gone] + min_bytes))
    spans = _spans(*(np.concatenate(c) for c in zip(*found)))
    new = pa.table({"pack": pa.array(list(spans), pa.int64()), "gone": pa.array(list(spans.values()), pa.binary())})
    return pa.concat_tables([known, new])


def _cut(text: bytes, spans: np.ndarray) -> tuple[bytes, int]:
    """A text without some spans, and how many separate ones these are."""
    parts, at, runs = [], -1, 0
    for start, end in spans.tolist():
        if start > at:
            parts.append(text[max(at, 0) : start])
            runs += 1
        at = max(at, end)
    parts.append(text[max(at, 0) :])
    return b"".join(parts), runs


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_bytes: int = 50) -> DataFrame:
    """What stays of every document: its id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (bytes).

    A byte goes if a string of ``min_bytes`` bytes around it also starts in a document with a smaller id,
    judged on the texts as given. Repeats within a document stay, as do those between rows of equal id;
    null ids come last and count as equal. A null text is an empty one. Repeated rows all stay. Very long
    texts are taken up in overlapping parts. Other columns are not read.
    """
    if not ANCHOR + 8 <= min_bytes <= 128:
        raise ValueError(f"min_bytes must be from {ANCHOR + 8} to 128")
    rows = docs.select(
        F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(_LAST)).alias("doc"), F.coalesce(utf8(text_column), F.lit(b"")).alias("text")
    )
    packs = _packed(rows)
    total = packs.agg(F.sum("size")).first()[0] or 0
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_strings(rows, total))
    anchors = 2 * total / (min_bytes - ANCHOR + 2)
    shared = _shared_anchors(packs, min_bytes, int(8 * anchors // GROUP_BYTES) + 1, frequent)
    shared = shared.groupBy("pack").agg(F.collect_list(F.struct("n", "anchors")).alias("shared"))
    groups = int(_width(min_bytes) * anchors // (4 * GROUP_BYTES)) + 1
    dealt = _deal(packs.join(shared, "pack", "left"), min_bytes, groups, frequent)
    found = dealt.groupBy("bucket").applyInArrow(lambda group: _repeats(group, min_bytes), "pack long, gone binary")
    found = found.groupBy("pack").agg(F.collect_list("gone").alias("gone"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            texts, ids = _texts(row), np.frombuffer(row["docs"], np.int64)
            spans = np.frombuffer(b"".join(row["gone"] or ()), np.int64).reshape(-1, 3)
            spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
            edges = np.searchsorted(spans[:, 0], np.arange(len(texts) + 1))
            kept = [_cut(text, spans[a:b, 1:]) for text, a, b in zip(texts, edges[:-1], edges[1:])]
            sizes = np.array([len(t) for t in texts], np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, mask=ids == _LAST), pa.array(sizes), pa.array(sizes - [len(k) for k, _ in kept]),
                pa.array([n for _, n in kept], pa.int64()), pa.array([k for k, _ in kept], pa.binary()),
            ], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    cuts = packs.join(found, "pack", "left").mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cuts.withColumnRenamed("id", id_column)
