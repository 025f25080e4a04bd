"""Formatting conversations as training windows of a bounded number of tokens.

A conversation's turns are written with turn markers; control strings inside the texts are escaped
reversibly. Running sums of the turns' tokens choose how many whole turns fit a window. Every window
after the first repeats the system turn and, within a limit, the turns just before it as context.
Only assistant texts are trained on, each exactly once: repeated ones are masked.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, STOP = "<|im_start|>", "<|im_end|>"
# Tokens that a turn's markers and role add to the words of its text.
TURN_TOKENS = 4
TARGET_ROLE, SYSTEM_ROLE = "assistant", "system"


def escape(text: str) -> str:
    """``text`` without ``<|``: one more backslash stands between the two characters."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class _Window:
    """Turns gathered for one window."""

    def __init__(self, repeated: list[tuple[str, str, int]]):
        self.turns = list(repeated)
        self.repeated = len(repeated)
        self.tokens = sum(t[2] for t in repeated)

    def add(self, turn: tuple[str, str, int]) -> None:
        self.turns.append(turn)
        self.tokens += turn[2]

    def row(self, conversation, number: int) -> tuple:
        parts, starts, stops, at = [], [], [], 0
        for i, (role, text, _) in enumerate(self.turns):
            head, body = f"{START}{_escape_role(role)}\n", escape(text)
            if role == TARGET_ROLE and i >= self.repeated:
                starts.append(at + len(head))
                stops.append(at + len(head) + len(body))
            parts += [head, body, STOP, "\n"]
            at += len(head) + len(body) + len(STOP) + 1
        return conversation, number, "".join(parts), self.repeated, self.tokens, starts, stops


def _windows(turns: Iterator[tuple], budget: int, history: int) -> Iterator[tuple]:
    """Windows of turns that come by conversation and in order.

    Holds one window, the system turn and the turns that may be repeated, never a conversation.
    """
    current, window = None, None
    system: list[tuple[str, str, int]] = []
    recent: deque[tuple[str, str, int]] = deque()
    number = 0
    for conversation, role, text in turns:
        turn = (role, text, len(text.split()) + TURN_TOKENS)
        if window is None or conversation != current:
            if window is not None:
                yield window.row(current, number)
            current, window, number = conversation, _Window([]), 0
            system, recent = [], deque()
        elif window.tokens + turn[2] > budget and len(window.turns) > window.repeated:
            yield window.row(current, number)
            number += 1
            room = budget - turn[2] - sum(t[2] for t in system)
            context, held = [], 0
            for past in reversed(recent):
                if held + past[2] > min(history, room):
                    break
                context.append(past)
                held += past[2]
            window = _Window(system + context[::-1])
        if role == SYSTEM_ROLE and not system and not recent:
            system = [turn]
        else:
            recent.append(turn)
            while len(recent) > 1 and sum(t[2] for t in recent) - recent[0][2] > history:
                recent.popleft()
        window.add(turn)
    if window is not None:
        yield window.row(current, number)


def format_conversations(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 512,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Windows of every conversation, in order within each partition.

    Columns: the conversation's id, ``window`` (from 0), ``text``, ``repeated`` (leading turns that
    an earlier window has had), ``tokens`` and ``loss_starts``/``loss_stops``: the spans of the text
    to train on, in characters. Tokens are words plus a fixed number per turn.

    Turns are ordered by ``turn`` (null first), then role and text; repeated rows stay. Null roles
    and texts are empty ones and a null id is a conversation of its own. Turns are never cut: one
    that exceeds ``budget`` has a window of its own next to the system turn. A conversation is
    streamed through one task in sorted order, holding one window at a time. Other columns are dropped.
    """
    names = [id_column, turn_column, role_column, text_column]
    rows = turns.select(*[F.col(f"`{c}`").alias(a) for c, a in zip(names, ("id", "turn", "role", "text"))])
    rows = rows.withColumns({"role": F.coalesce("role", F.lit("")), "text": F.coalesce("text", F.lit(""))})
    kind = dict(rows.dtypes)["id"]
    # The id travels as text, so that whole numbers stay exact next to nulls.
    ordered = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").select(F.col("id").cast("string").alias("id"), "role", "text")
    columns = ["id", "window", "text", "repeated", "tokens", "loss_starts", "loss_stops"]

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        each = (
            (None if pd.isna(i) else i, role, text)
            for batch in batches for i, role, text in zip(batch["id"], batch["role"], batch["text"])
        )
        held, size = [], 0
        for row in _windows(each, budget, history):
            held.append(row)
            size += len(row[2])
            if size > 4_000_000:
                yield pd.DataFrame(held, columns=columns)
                held, size = [], 0
        yield pd.DataFrame(held, columns=columns)

    out = ordered.mapInPandas(
        formatted,
        "id string, window long, text string, repeated long, tokens long, loss_starts array<long>, loss_stops array<long>",
    )
    return out.select(F.col("id").cast(kind).alias(id_column), *columns[1:])


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a window's text, repeated ones included."""
    turns = []
    for part in text.split(START)[1:]:
        role, _, body = part.partition("\n")
        turns.append((_unescape_role(role), unescape(body[: body.index(STOP)])))
    return turns


def conversation_digests(windows: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """What the windows of each conversation hold, read back from their texts.

    One row per conversation: ``n_turns``; ``turns_sha256`` of role, line feed, text and line feed of
    every turn; ``loss_chars`` and ``loss_sha256`` of the unescaped text under the loss spans;
    ``formatted_chars`` of all windows and ``n_windows``. Two datasets formatted with different
    budgets agree in all but the last two. Expects the order that ``format_conversations`` gives.
    """
    kind = dict(windows.dtypes)[id_column]
    columns = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_windows"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, open_, current = [], False, None
        for batch in batches:
            for i, text, repeated, starts, stops in zip(*(batch[c] for c in ("id", "text", "repeated", "loss_starts", "loss_stops"))):
                i = None if pd.isna(i) else i
                if not open_ or i != current:
                    if open_:
                        rows.append((current, turns, whole.hexdigest(), chars, loss.hexdigest(), formatted, number))
                    open_, current = True, i
                    turns = chars = formatted = number = 0
                    whole, loss = hashlib.sha256(), hashlib.sha256()
                for role, body in read_turns(text)[int(repeated):]:
                    turns += 1
                    whole.update(f"{role}\n{body}\n".encode("utf-8", "replace"))
                for a, b in zip(starts, stops):
                    target = unescape(text[a:b])
                    chars += len(target)
                    loss.update(target.encode("utf-8", "replace"))
                formatted += len(text)
                number += 1
            yield pd.DataFrame(rows, columns=columns)
            rows = []
        if open_:
            rows.append((current, turns, whole.hexdigest(), chars, loss.hexdigest(), formatted, number))
        yield pd.DataFrame(rows, columns=columns)

    texts = windows.select(F.col(f"`{id_column}`").cast("string").alias("id"), "text", "repeated", "loss_starts", "loss_stops")
    out = texts.mapInPandas(
        read,
        "id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long",
    )
    return out.select(F.col("id").cast(kind).alias(id_column), *columns[1:])
