"""Quality rules with a ledger of failure bits.

Every text is measured once and every rule is evaluated once; the result is a ledger row with
the measurements and one bit per failed rule. Policies are named sets of rules applied to the
stored bits, so that changing a policy, comparing two of them or asking what a rule costs
(`ablation`) never reads a text again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StructField, StructType

from orebody.llm.text import ASCII_SPACES, drop_names, utf8

SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals"]


def repeated_window_words(words: list[bytes], size: int = 3) -> int:
    """Words that lie in a window of ``size`` words which occurs at least twice in the list."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    covered = np.zeros(len(words) + 1, np.int32)
    for i, window in enumerate(windows):
        j = first.setdefault(window, i)
        if j != i:
            covered[i] += 1
            covered[i + size] -= 1
            if j >= 0:
                covered[j] += 1
                covered[j + size] -= 1
    return int((np.cumsum(covered)[:-1] > 0).sum())


def measure_text(data: bytes | None) -> tuple[int, ...]:
    """Measurements of one text, in the order of ``MEASURES`` (all 0 for null).

    Words; characters in words; characters of ``SYMBOLS``; lines with a word that equal an
    earlier line; words in repeated three-word windows; lines with a word; letters; capitals.
    """
    if not data:
        return (0,) * len(MEASURES)
    text = data.decode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    lower, upper = text.lower(), text.upper()
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    same_size = len(lower) == len(upper) == len(text)
    if same_size:
        low = np.frombuffer(lower.encode("utf-32-le", "replace"), np.uint32)
        up = np.frombuffer(upper.encode("utf-32-le", "replace"), np.uint32)
        letters, capitals = int((low != up).sum()), int((low != codes).sum())
    else:  # some letters change length with their case
        letters, capitals = sum(map(str.isalpha, text)), sum(map(str.isupper, text))
    return (
        len(words),
        len(text) - sum(map(text.count, ASCII_SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(lines),
        letters,
        capitals,
    )


@pandas_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def _measure(texts: pd.Series) -> pd.DataFrame:
    rows = np.array([measure_text(t) for t in texts], np.int64).reshape(-1, len(MEASURES))
    return pd.DataFrame(rows, columns=MEASURES)


@dataclass(frozen=True)
class Rule:
    """A named test over the measurements; ``fails`` is a Boolean SQL expression.

    The rule's place in the list passed to ``rule_ledger`` is its bit. Rules are only appended,
    so stored ledgers keep their meaning.
    """

    name: str
    fails: str


@dataclass(frozen=True)
class Policy:
    """A version and the names of the rules that reject a document."""

    version: str
    rules: tuple[str, ...]


# Thresholds as integer comparisons, so that a text on the border is decided exactly.
RULES = [
    Rule("too_short", "n_words < 50"),
    Rule("repeated_passages", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > 3 * n_words"),
    Rule("duplicate_lines", "n_lines >= 4 and 10 * n_dup_lines > 3 * n_lines"),
    Rule("shouting", "n_letters >= 100 and 2 * n_capitals > n_letters"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
]
BASE_POLICY = Policy("base", ("too_short", "repeated_passages"))
POLICIES = {
    "base": BASE_POLICY,
    "v1": Policy("v1", tuple(rule.name for rule in RULES)),
}


def rule_ledger(docs: DataFrame, text_column: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with the measurements and ``failures``, one bit per failed rule.

    Bit i belongs to ``rules[i]``; at most 63 rules. A null or blank text measures 0 everywhere.
    Columns of ``docs`` named like a result column are replaced; every row stays.
    """
    if len(rules) > 63:
        raise ValueError("a ledger holds at most 63 rules")
    # Marked non-deterministic so that a filter on the results does not measure a text twice.
    measured = _measure.asNondeterministic()(utf8(text_column))
    rest = drop_names(docs, [c for c in [*MEASURES, "failures", "measured"] if c != text_column])
    out = rest.withColumn("measured", measured).select(
        *[F.col(f"`{c}`") for c in rest.columns], *[F.col(f"measured.{m}").alias(m) for m in MEASURES]
    )
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return out.withColumn("failures", bits)


def policy_mask(policy: Policy, rules: list[Rule] = RULES) -> int:
    """The bits of the policy's rules."""
    places = {rule.name: i for i, rule in enumerate(rules)}
    return sum(1 << places[name] for name in set(policy.rules))


def rejects(policy: Policy, rules: list[Rule] = RULES) -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy, rules)).cast("long")) != 0


def apply_policy(ledger: DataFrame, policy: Policy, rules: list[Rule] = RULES) -> DataFrame:
    """The ledger with ``policy`` (its version) and ``kept``."""
    return drop_names(ledger, ["policy", "kept"]).withColumns(
        {"policy": F.lit(policy.version), "kept": ~rejects(policy, rules)}
    )


def ablation(ledger: DataFrame, policy: Policy, rules: list[Rule] = RULES) -> DataFrame:
    """What each rule of a policy does, from the stored bits alone.

    One row per rule: ``failed`` documents that fail it, ``only`` documents that fail it and no
    other rule of the policy (they would be kept without it), and ``documents`` in all. The
    bits are first counted by their combination, of which there are few.
    """
    masked = F.col("failures").bitwiseAND(F.lit(policy_mask(policy, rules)).cast("long"))
    combinations = ledger.groupBy(masked.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    total = F.coalesce(F.sum("n"), F.lit(0))
    sums = [total.alias("documents")]
    named = [(i, r.name) for i, r in enumerate(rules) if r.name in policy.rules]
    for i, name in named:
        bit = F.lit(1 << i).cast("long")
        failed = F.sum(F.when(F.col("bits").bitwiseAND(bit) != 0, F.col("n")).otherwise(0))
        only = F.sum(F.when(F.col("bits") == bit, F.col("n")).otherwise(0))
        sums.append(F.struct(F.lit(name).alias("rule"), F.coalesce(failed, F.lit(0)).alias("failed"), F.coalesce(only, F.lit(0)).alias("only")).alias(f"r{i}"))
    return (
        combinations.agg(*sums)
        .select("documents", F.explode(F.array(*[F.col(f"r{i}") for i, _ in named])).alias("r"))
        .select("r.rule", "r.failed", "r.only", "documents")
    )
