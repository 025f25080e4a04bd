"""A class-based bigram language model trained on the documents themselves.

Exchange clustering puts the most frequent words into classes: starting from classes dealt by
frequency, each word moves to the class that makes the corpus most likely given its neighbours'
classes, until few words move. Every other word then joins the class that is likeliest between its
neighbours. The probability of a word is that of its class after the previous word's class, times
that of the word within its class:

    p(word | previous) = p(class(word) | class(previous)) * p(word | class(word))

A single unseen word has one more class, as likely after every class as one count among all words,
so every text has a probability and all of them sum to one.

Sizes: word counts, word pairs and the rarer words' classes are found over all training documents
and stay distributed. What tasks get whole is bounded by parameters: the classes and counts of at
most ``frequent`` words and a matrix of classes. Words rarer than that meet their classes and
counts in a join; none of them is frequent enough to make a hot key.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from orebody.llm.text import utf8
from orebody.session import stage

# Counted once after the words of every text; also what precedes a text's first word.
END = b""
# Entries a task gathers before it hands them on.
_WORDS_HELD = 400_000
_PAIRS_HELD = 4_000_000
_ROWS_HELD = 50_000
# Pairs of neighbours in a packed block, which goes on to the end of its last word.
_BLOCK_PAIRS = 1_000_000


def tokens_of(text: bytes | None) -> list[bytes]:
    """Words of a text with A-Z in lower case, then the end token."""
    words = text.lower().split() if text else []
    words.append(END)
    return words


def count_tokens(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``word`` (binary) and ``n``: how often each token occurs in all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(tokens_of(text.as_py()))
                if len(held) > _WORDS_HELD:
                    yield _word_batch(held)
                    held.clear()
        yield _word_batch(held)

    partial = docs.select(utf8(text_column).alias("text")).mapInArrow(counted, "word binary, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def _word_batch(held: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(held.keys()), pa.binary()), pa.array(list(held.values()), pa.int64())], ["word", "n"]
    )


def _most_frequent(counts: DataFrame, limit: int) -> list[tuple[bytes, int]]:
    """At most ``limit`` words by falling count: all words above the lowest count that fits.

    The count is found from a histogram of counts in steps of a sixteenth of an octave, so no
    task sorts the vocabulary. Words of equal count are kept or left together.
    """
    level = F.floor(F.log2(F.col("n").cast("double")) * 16)
    histogram = counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words")).collect()
    held, lowest = 0, None
    for row in sorted(histogram, key=lambda r: -r["level"]):
        if held + row["words"] > limit:
            break
        held, lowest = held + row["words"], row["level"]
    if lowest is None:
        return []
    found = counts.where(level >= F.lit(lowest)).select("word", "n").toArrow()
    return sorted(zip(found["word"].to_pylist(), found["n"].to_pylist()), key=lambda x: (-x[1], x[0]))


def _neighbour_blocks(docs: DataFrame, text_column: str, places: dict[bytes, int]) -> DataFrame:
    """How often places follow each other in all texts (unlisted words: the last place), as packed arrays.

    Each pair is there by its first word (side 0) and by its second (1). All pairs of a word lie in one
    block; it has at most one per place and side, which bounds the most frequent word's share. A block
    lists the other words (``other``) and counts (``n``, in the narrowest type that holds them) run by
    run: ``run`` is twice the word plus the side, and ``length`` its number of pairs.
    """
    size = len(places) + 1
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = docs.sparkSession.sparkContext.broadcast(places)
    kinds = {"codes": np.int64, "n": np.int64}

    def summed(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(codes)
        codes, n = codes[order], n[order]
        first = np.flatnonzero(np.diff(codes, prepend=-1))
        return codes[first], np.add.reduceat(n, first) if len(first) else n

    def dealt(codes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found, n = np.unique(np.concatenate(codes), return_counts=True)
        first, second = np.divmod(found, size)
        for side, (word, other) in enumerate(((first, second), (second, first))):
            part = (word % tasks).astype(np.int32)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(tasks + 1))
            held = np.flatnonzero(np.diff(edges))
            rows = [order[edges[p] : edges[p + 1]] for p in held]
            # Codes hold the word, the side and the other word.
            both = [((word[r] * 2 + side) * size + other[r]).tobytes() for r in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(held, pa.int32()), pa.array(both, pa.binary()), pa.array([n[r].tobytes() for r in rows], pa.binary())],
                ["part", *kinds],
            )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get, end = shared.value.get, shared.value.get(END, size - 1)
        held, count = [], 0
        for batch in batches:
            for text in batch.column(0):
                words = tokens_of(text.as_py())
                ids = np.fromiter(map(get, words, repeat(size - 1)), np.int64, len(words))
                held.append(np.concatenate(([end], ids[:-1])) * size + ids)
                count += len(ids)
                if count > _PAIRS_HELD:
                    yield from dealt(held)
                    held, count = [], 0
        if held:
            yield from dealt(held)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, n, held = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        more = []
        for batch in batches:
            for i in range(batch.num_rows):
                more.append([np.frombuffer(batch.column(name)[i].as_py(), kind) for name, kind in kinds.items()])
                held += len(more[-1][0])
                if held > _PAIRS_HELD:
                    codes, n = summed(*(np.concatenate(c) for c in zip((codes, n), *more)))
                    more, held = [], 0
        codes, n = summed(*(np.concatenate(c) for c in zip((codes, n), *more)))
        at = 0
        while at < len(codes):
            last = codes[min(at + _BLOCK_PAIRS, len(codes)) - 1] // (2 * size)
            end = np.searchsorted(codes, (last + 1) * 2 * size)
            run, other = np.divmod(codes[at:end], size)
            runs, length = np.unique(run, return_counts=True)
            kind = np.min_scalar_type(n[at:end].max())
            columns = runs, length, other.astype(np.min_scalar_type(size)), n[at:end].astype(kind)
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns] + [pa.array([kind.str])], names)
            at = end

    names = ["run", "length", "other", "n", "kind"]
    rows = docs.select(utf8(text_column).alias("text")).mapInArrow(counted, "part int, codes binary, n binary")
    return rows.repartition(tasks, "part").mapInArrow(packed, "run binary, length binary, other binary, n binary, kind string")


def _unpacked(batches: Iterator[pa.RecordBatch], places: int) -> Iterator[list[np.ndarray]]:
    """``run``, ``length``, ``other`` and ``n`` of every block over that many places."""
    for batch in batches:
        for *columns, kind in zip(*batch.columns):
            kinds = np.int64, np.int64, np.min_scalar_type(places), kind.as_py()
            yield [np.frombuffer(v.as_py(), k) for v, k in zip(columns, kinds)]


def _neighbour_gains(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a next and a previous neighbour in one class (column) add for a word in another (row).

    Dividing by the size of the word's class counts in that a word is a smaller part of a larger class.
    """
    smooth = matrix + 0.01
    return np.log(smooth / smooth.sum(1)[:, None]), np.log(smooth / smooth.sum(0)[None, :]).T


def _exchange(
    blocks: DataFrame, classes: np.ndarray, size: int, matrix: np.ndarray | None = None, turn: int = 0
) -> tuple[dict[int, int], np.ndarray]:
    """One pass over all pairs: the likeliest class of every word whose turn it is, and the class matrix.

    The matrix counts how often each class follows each class; the one given, from the pass before,
    says how likely classes are. Without it no word moves. The last class (words outside the
    vocabulary) neither gains nor loses words. Parts of the matrix are added up before they reach the
    driver, which gets one number per word and cell however many tasks there are.
    """
    gains = None if matrix is None else _neighbour_gains(matrix)

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of a word and its class, then of cells of the matrix (-1 and below) and their counts."""
        total = np.zeros((size, size))
        for run, length, other, n in _unpacked(batches, len(classes)):
            # How often each class is next to the word of each run.
            cells = np.repeat(np.arange(len(run)) * size, length) + classes[other]
            profile = np.bincount(cells, n, len(run) * size).reshape(-1, size)
            first = run % 2 == 0
            np.add.at(total, classes[run[first] // 2], profile[first])
            if gains is None:
                continue
            words, at = np.unique(run // 2, return_inverse=True)
            gain = np.zeros((len(words), size))
            for side, likely in zip((first, ~first), gains):
                gain[at[side]] += profile[side] @ likely.T
            mine = (words % 2 == turn) & (classes[words] != size - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[mine], pa.int32()), pa.array(gain[mine, : size - 1].argmax(1), pa.float64())], ["word", "value"]
            )
        total = total.ravel()
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(-1 - cell, pa.int32()), pa.array(total[cell])], ["word", "value"])

    found = blocks.mapInArrow(passed, "word int, value double").groupBy("word").agg(F.sum("value").alias("value")).toArrow()
    word, value = found["word"].to_numpy(), found["value"].to_numpy()
    new = np.zeros(size * size)
    new[-1 - word[word < 0]] = value[word < 0]
    return dict(zip(word[word >= 0].tolist(), value[word >= 0].astype(int).tolist())), new.reshape(size, size)


def exchange_classes(
    docs: DataFrame, text_column: str, places: dict[bytes, int], classes: int, rounds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Class of every place (the last place has the last class) and the final class matrix.

    Words of even and odd place move in turn, so that two neighbours never swap past each other.
    Ends after ``rounds`` rounds or when less than one word in a thousand moves.
    """
    size = classes + 1
    of = np.append(np.arange(len(places)) % classes, classes)
    blocks = stage(_neighbour_blocks(docs, text_column, places), reliable=True)
    _, matrix = _exchange(blocks, of, size)
    for _ in range(rounds):
        moved = 0
        for turn in (0, 1):
            found, matrix = _exchange(blocks, of, size, matrix, turn)
            of = of.copy()
            for word, best in found.items():
                moved += of[word] != best
                of[word] = best
        if 1000 * moved < len(places):
            break
    return of, _exchange(blocks, of, size)[1]


def _other_words(docs: DataFrame, text_column: str, places: dict[bytes, int], of: np.ndarray) -> DataFrame:
    """A row for each time a word without a place occurs, all rows of a word together.

    ``around`` holds the classes before and after it (``before * size + after``; the last class for
    a word without a place), ``next`` the following word if that has no place either.
    """
    size = int(of[-1]) + 1
    shared = docs.sparkSession.sparkContext.broadcast((places, of))

    def batch_of(words: list, around: list[np.ndarray], following: list) -> pa.RecordBatch:
        codes = np.concatenate(around or [np.zeros(0, np.int64)])
        return pa.RecordBatch.from_arrays(
            [pa.array(words, pa.binary()), pa.array(codes, pa.int32()), pa.array(following, pa.binary())], ["word", "around", "next"]
        )

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, of = shared.value
        unplaced = len(places)
        words, around, following = [], [], []
        for batch in batches:
            for text in batch.column(0):
                tokens = tokens_of(text.as_py())
                ids = np.fromiter(map(places.get, tokens, repeat(unplaced)), np.int64, len(tokens))
                at = np.flatnonzero(ids == unplaced)
                # The end token also precedes the first word.
                after = (at + 1) % len(ids)
                words += [tokens[i] for i in at.tolist()]
                around.append(of[ids[at - 1]] * size + of[ids[after]])
                following += [tokens[i] if o else None for i, o in zip(after.tolist(), (ids[after] == unplaced).tolist())]
                if len(words) > _ROWS_HELD:
                    yield batch_of(words, around, following)
                    words, around, following = [], [], []
        yield batch_of(words, around, following)

    rows = docs.select(utf8(text_column).alias("text")).mapInArrow(found, "word binary, around int, next binary")
    return rows.repartition("word").sortWithinPartitions("word")


def _place_others(
    docs: DataFrame, text_column: str, places: dict[bytes, int], of: np.ndarray, matrix: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """The likeliest class of every word without a place, and the class matrix of all words.

    The frame has ``word``, its count ``n`` and its ``class``. Classes without words stay empty.
    """
    size = len(matrix)
    after, before = _neighbour_gains(matrix)
    closed = np.bincount(of[:-1], minlength=size)[: size - 1] == 0

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Three kinds of rows: a word's class (``second``); a word after one of class ``first``; pairs of classes."""
        total = np.zeros(size * size, np.int64)

        def whole_words(rows: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
            times = np.diff(np.append(starts, len(rows)))
            group = np.repeat(np.arange(len(starts)), times)
            previous, following = np.divmod(rows["around"].to_numpy(), size)
            cells = np.concatenate((group * 2 * size + following, group * 2 * size + size + previous))
            profile = np.bincount(cells, minlength=len(starts) * 2 * size).reshape(-1, 2 * size)
            gain = profile[:, :size] @ after.T + profile[:, size:] @ before.T
            best = np.where(closed, -np.inf, gain[:, : size - 1]).argmax(1)
            own = best[group]
            for first, second, known in ((own, following, following), (previous, own, previous)):
                total[:] += np.bincount((first * size + second)[known < size - 1], minlength=size * size)
            open_pair = rows["next"].is_valid().to_numpy()
            more = int(open_pair.sum())
            words = pa.concat_arrays([rows["word"].take(starts).combine_chunks(), rows["next"].drop_null().combine_chunks()])
            return pa.RecordBatch.from_arrays([
                words,
                pa.concat_arrays([pa.nulls(len(starts), pa.int32()), pa.array(own[open_pair], pa.int32())]),
                pa.concat_arrays([pa.array(best, pa.int32()), pa.nulls(more, pa.int32())]),
                pa.array(np.append(times, np.ones(more, np.int64)), pa.int64()),
            ], names)

        names, held = ["word", "first", "second", "n"], None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]).combine_chunks() if held else rows
            if not len(rows):
                continue
            word = rows["word"].combine_chunks()
            starts = np.append(0, 1 + np.flatnonzero(pc.not_equal(word[1:], word[:-1]).to_numpy(zero_copy_only=False)))
            # The last word may go on in the next batch.
            held = rows.slice(starts[-1])
            if len(starts) > 1:
                yield whole_words(rows.slice(0, starts[-1]), starts[:-1])
        if held:
            yield whole_words(held, np.zeros(1, np.int64))
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([
            pa.nulls(len(pairs), pa.binary()), pa.array(pairs // size, pa.int32()), pa.array(pairs % size, pa.int32()), pa.array(total[pairs]),
        ], names)

    rows = _other_words(docs, text_column, places, of).mapInArrow(placed, "word binary, first int, second int, n long")
    rows = stage(rows, reliable=True)
    others = rows.where("first is null").select("word", "n", F.col("second").alias("class"))
    # Pairs of two words without a place: the second word's class is joined.
    both = rows.where("second is null").groupBy("word", "first").agg(F.sum("n").alias("n"))
    both = both.join(others.select("word", F.col("class").alias("second")), "word").select("first", "second", "n")
    pairs = both.unionByName(rows.where("word is null").select("first", "second", "n")).groupBy("first", "second").agg(F.sum("n").alias("n"))
    whole = matrix.copy()
    whole[-1], whole[:, -1] = 0, 0
    for first, second, n in pairs.collect():
        whole[first, second] += n
    return others, whole


@dataclass
class ClassModel:
    """A fitted model; everything but ``others`` is bounded by the fitting parameters."""

    others: DataFrame  # word, count (n) and class of the training tokens that are not in ``words``
    total: int  # training tokens
    distinct: int  # different training tokens
    words: dict[bytes, int]  # places of the most frequent tokens
    log_count: np.ndarray  # log10(count + 1) by place
    emission: np.ndarray  # log10 of a word's share of its class by place; last: an unseen word
    class_of: np.ndarray  # class by place; last: an unseen word
    class_size: np.ndarray  # log10 of the training tokens of each class; last: 0
    transition: np.ndarray  # log10 p(class | previous class)


def fit_class_model(
    docs: DataFrame,
    text_column: str = "text",
    classes: int = 64,
    vocabulary: int = 32_768,
    frequent: int = 400_000,
    rounds: int = 10,
) -> ClassModel:
    """Count tokens, put them into classes and estimate the model from all texts of ``docs``.

    ``vocabulary`` bounds the words that are clustered with each other, before all others join their
    classes, and ``frequent`` those whose classes and counts are shipped to the tasks. An empty
    table gives a model that knows no token.
    """
    counts = stage(count_tokens(docs, text_column), reliable=True)
    sums = counts.agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("distinct")).first()
    total, distinct = sums["total"] or 0, sums["distinct"]
    ranked = _most_frequent(counts, frequent)
    n = np.array([c for _, c in ranked], np.float64)
    known = min(vocabulary, len(ranked))
    places = {word: i for i, (word, _) in enumerate(ranked[:known])}
    if known:
        of, matrix = exchange_classes(docs, text_column, places, classes, rounds)
    else:
        of, matrix = np.array([classes]), np.zeros((classes + 1, classes + 1))
    others, matrix = _place_others(docs, text_column, places, of, matrix)
    class_of = np.append(of[:known], np.full(len(ranked) - known + 1, classes))
    if len(ranked) > known:
        # Words of equal count are all ranked or all left to the join.
        listed = others.where(F.col("n") >= ranked[-1][1]).toArrow()
        found = dict(zip(listed["word"].to_pylist(), listed["class"].to_pylist()))
        class_of[known:-1] = [found[word] for word, _ in ranked[known:]]
    if ranked:
        others = others.where(F.col("n") < ranked[-1][1])
    # Every token follows one other, so a column's sum is its class's tokens. Classes without words
    # get no probability; the unseen word has that of one count among all words.
    held, unseen = matrix.sum(0), 1 / (total + distinct + 1)
    transition = (matrix + classes * held / max(1, total)) / (matrix.sum(1, keepdims=True) + classes) * (1 - unseen)
    transition[:, -1] = unseen
    class_size = np.log10(np.maximum(held, 1))
    return ClassModel(
        others, total, distinct, {word: i for i, (word, _) in enumerate(ranked)}, np.log10(n + 1),
        np.append(np.log10(n) - class_size[class_of[:-1]], 0.0), class_of, class_size, np.log10(np.maximum(transition, 1e-300)),
    )


def score_texts(docs: DataFrame, model: ClassModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token counts and log10 probabilities of every text, one row per input row.

    ``n_tokens`` counts the words and the end token, ``n_known`` those seen in training.
    ``base_score`` is the probability under single-word counts with one added, ``score`` that
    under the class model. A null text is an empty one: its end token alone is scored. Repeated
    rows and null ids are scored like others; other columns of ``docs`` are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.words, model.log_count, model.emission, model.class_of, model.transition)
    )
    matrices = docs.sparkSession.sparkContext.broadcast((model.class_size, model.transition))

    @pandas_udf("n_tokens long, n_known long, counted double, score double, rest array<binary>, pairs array<int>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        """Scores of what is listed; unlisted words in ``rest``, and the pairs of classes they are part of.

        In ``pairs`` -1 stands for the class of the first word of ``rest``, -2 for that of the second.
        """
        words, log_count, emission, class_of, transition = shared.value
        unlisted = len(log_count)
        out = []
        for text in texts:
            tokens = tokens_of(text)
            ids = np.fromiter(map(words.get, tokens, repeat(unlisted)), np.int64, len(tokens))
            listed = ids < unlisted
            path, rest = class_of[ids], {}
            for i in np.flatnonzero(~listed).tolist():
                path[i] = -1 - rest.setdefault(tokens[i], len(rest))
            # The end token also precedes the first word.
            previous = np.concatenate((path[-1:], path[:-1]))
            sure = (path >= 0) & (previous >= 0)
            score = emission[ids[listed]].sum() + transition[previous[sure], path[sure]].sum()
            pairs = np.stack((previous[~sure], path[~sure]), 1).ravel().astype(np.int32)
            out.append((len(ids), int(listed.sum()), log_count[ids[listed]].sum(), score, list(rest), pairs))
        return pd.DataFrame(out, columns=["n_tokens", "n_known", "counted", "score", "rest", "pairs"])

    @pandas_udf("n_known long, counted double, score double")
    def completed(pairs: pd.Series, places: pd.Series, counts: pd.Series, classes: pd.Series) -> pd.DataFrame:
        """What the pairs with unlisted words add, given the places in ``rest`` of those seen in training."""
        class_size, transition = matrices.value
        out = []
        for pair, place, count, found in zip(pairs, places, counts, classes):
            if not len(pair):
                out.append((0, 0.0, 0.0))
                continue
            n, of = np.zeros(-pair.min(), np.int64), np.full(-pair.min(), len(class_size) - 1)
            if place is not None:
                n[place], of[place] = count, found
            own = -1 - pair[1::2][pair[1::2] < 0]
            path = pair.astype(np.int64)
            path[pair < 0] = of[-1 - path[pair < 0]]
            share = np.log10(np.maximum(n, 1)) - class_size[of]
            score = transition[path[::2], path[1::2]].sum() + share[own].sum()
            out.append((int((n[own] > 0).sum()), np.log10(n[own] + 1).sum(), score))
        return pd.DataFrame(out, columns=["n_known", "counted", "score"])

    # Marked non-deterministic so that no optimizer rule evaluates them twice for a row.
    read = scored.asNondeterministic()(utf8(text_column))
    # Row numbers of a written table stay the same when it is read again.
    rows = stage(docs.select(F.col(f"`{id_column}`").alias("id"), read.alias("s")).select("id", "s.*"), reliable=True)
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    rare = (
        rows.select("row", F.posexplode("rest").alias("place", "word")).join(model.others, "word")
        .groupBy("row").agg(F.collect_list(F.struct("place", "n", "class")).alias("found"))
    )
    more = completed.asNondeterministic()("pairs", "found.place", "found.n", "found.class")
    level = math.log10(model.total + model.distinct + 1)
    return rows.drop("rest").join(rare, "row", "left").withColumn("more", more).select(
        F.col("id").alias(id_column), "n_tokens", (F.col("n_known") + F.col("more.n_known")).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("counted") + F.col("more.counted") - F.col("n_tokens") * F.lit(level)).alias("base_score"),
        (F.col("score") + F.col("more.score")).alias("score"),
    )
