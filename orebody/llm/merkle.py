"""Document fingerprints: a Merkle tree over sections and paragraphs.

A text is cut into sections at blank lines and into paragraphs at line ends. Every paragraph has
a digest, a section's digest is that of its paragraphs' digests, and the root that of the
sections' digests. Equal roots mean equal texts; where roots differ, only the sections whose
digests differ need to be opened to find the edited paragraphs.

The leaves below a paragraph are short passages, each with the white space after its words. A passage
ends where the hash of its last word says so, so that a word put in or taken out changes only the
passage around it, and a paragraph's digest is that of its passages' digests. The share of leaves that
two trees have in common says how alike the texts are, whatever their length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orebody.llm.text import drop_names

SECTION_BREAK = "\n\n"
PARAGRAPH_BREAK = "\n"
# A word and the white space after it; white space that starts a paragraph stands alone.
WORD_AND_SPACE = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*|[\x20\x09-\x0D]+"
# A passage ends after one word in so many, on average.
PASSAGE_WORDS = 4


def _digest(children: Column) -> Column:
    """Digest of an ordered list of fixed-length digests."""
    return F.sha2(F.array_join(children, "").cast("binary"), 256)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _passages(paragraph: Column) -> Column:
    """Digests of a paragraph's passages in order; written one after another, these are the paragraph."""

    def cut(words: Column) -> Column:
        last = F.size(words)
        closes = lambda word, i: (i == last - 1) | (F.pmod(F.xxhash64(word), F.lit(PASSAGE_WORDS)) == 0)
        marks = F.filter(F.transform(words, lambda word, i: F.when(closes(word, i), i + 1)), lambda end: end.isNotNull())
        return _once(marks, lambda ends: F.transform(ends, lambda end, k: passage(words, F.when(k > 0, F.get(ends, k - 1)).otherwise(0), end)))

    def passage(words: Column, start: Column, end: Column) -> Column:
        return F.sha2(F.array_join(F.slice(words, start + 1, end - start), "").cast("binary"), 256)

    return _once(F.regexp_extract_all(paragraph, F.lit(WORD_AND_SPACE), F.lit(0)), cut)


def merkle_tree(text: str | Column) -> Column:
    """The tree of a text column: ``root``, ``sections`` and ``passages``.

    ``root`` is a SHA-256 hex string. ``sections`` lists each section's ``digest`` and its
    ``paragraphs``' digests in order. ``passages`` holds the distinct leaves, each as a hash of its
    digest. A null text has the tree of an empty one.
    """
    column = F.col(f"`{text}`") if isinstance(text, str) else text
    leaves = F.transform(
        F.split(F.coalesce(column, F.lit("")), SECTION_BREAK),
        lambda s: F.transform(F.split(s, PARAGRAPH_BREAK), _passages),
    )

    def section(paragraphs: Column) -> Column:
        return _once(F.transform(paragraphs, _digest), lambda ps: F.struct(_digest(ps).alias("digest"), ps.alias("paragraphs")))

    def tree(found: Column) -> Column:
        passages = F.array_distinct(F.transform(F.flatten(F.flatten(found)), lambda leaf: F.xxhash64(leaf)))
        return _once(
            F.transform(found, section),
            lambda ss: F.struct(_digest(ss["digest"]).alias("root"), ss.alias("sections"), passages.alias("passages")),
        )

    return _once(leaves, tree)


def likeness(left: Column, right: Column) -> Column:
    """Likeness of two trees from 0 to 1: twice the common leaves over all leaves.

    Trees with equal roots score 1.
    """
    common = F.size(F.array_intersect(left["passages"], right["passages"]))
    both = F.size(left["passages"]) + F.size(right["passages"])
    return F.when((left["root"] == right["root"]) | (both == 0), F.lit(1.0)).otherwise(2.0 * common / both)


def differing_paragraphs(left: Column, right: Column) -> Column:
    """Places (``section``, ``paragraph``, counted from 0) at which two trees differ.

    Sections with equal digests are skipped without looking at their paragraphs. A section or
    paragraph that only one tree has counts as different.
    """
    empty = F.array().cast("array<string>")
    sides = F.arrays_zip(left["sections"].alias("a"), right["sections"].alias("b"))

    def opened(pair: Column, s: Column) -> Column:
        a = F.coalesce(pair["a"]["paragraphs"], empty)
        b = F.coalesce(pair["b"]["paragraphs"], empty)
        marks = F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y))
        found = F.transform(marks, lambda m, p: F.struct(s.alias("section"), p.alias("paragraph"), m.alias("differs")))
        changed = F.filter(found, lambda f: f["differs"])
        return F.transform(changed, lambda f: F.struct(f["section"].alias("section"), f["paragraph"].alias("paragraph")))

    same = lambda pair: pair["a"]["digest"].eqNullSafe(pair["b"]["digest"])
    none = F.array().cast("array<struct<section:int,paragraph:int>>")
    return F.flatten(F.transform(sides, lambda pair, s: F.when(same(pair), none).otherwise(opened(pair, s))))


def fingerprint_documents(docs: DataFrame, text_column: str = "text", name: str = "tree") -> DataFrame:
    """``docs`` with the Merkle tree of a text column; a column of that name is replaced."""
    if name == text_column:
        raise ValueError("the tree needs a column of its own")
    return drop_names(docs, [name]).withColumn(name, merkle_tree(text_column))
