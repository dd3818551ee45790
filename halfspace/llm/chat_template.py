"""A chat template that marks turns so that no text can forge one, in SQL functions alone.

Inside a text, every control string and every backslash gets a backslash after its first character.
Control strings are then found only where the template put them, and reading back is exact.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What opens and closes a turn of each role. Any other role is spelt out between the first two of
# _OTHER_MARKS, and its text ends at the third.
_ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_CUSTOM_ROLE_MARKERS = ("[ROLE]", "[/ROLE]", "[/TURN]")

CONTROL_STRINGS = (
    "<s>",
    *(mark for marks in _ROLE_MARKERS.values() for mark in marks),
    *_CUSTOM_ROLE_MARKERS,
)


def escape(text: Column) -> Column:
    special = "|".join(map(re.escape, (*CONTROL_STRINGS, "\\")))
    return F.regexp_replace(text, f"(?={special}).", r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def format_chats(
    chats: DataFrame, *, id_column: str = "record_id", turns_column: str = "turns"
) -> DataFrame:
    """For each row ``record_id``, the formatted ``text`` and its ``loss_spans`` (start, end).

    The spans count code points from 0 and cover exactly the assistant's escaped texts. A null role
    or text is empty, no turns give an empty text, and null turns give a null one. Rows are judged
    alone, and consecutive parts of a conversation concatenate to the text of the whole.
    """
    rendered = chats.select(
        F.col(id_column).alias("record_id"),
        F.transform(turns_column, _render_turn).alias("turns"),
    )
    ends = "aggregate(turns, array(0), (at, t) -> at || array(element_at(at, -1) + len(t.text)))"
    opener, closer = map(len, _ROLE_MARKERS["assistant"])
    span = f"named_struct('start', ends[i] + {opener}, 'end', ends[i + 1] - {closer})"
    return rendered.selectExpr("*", f"explode(array({ends})) AS ends").selectExpr(
        "record_id",
        "array_join(turns.text, '') AS text",
        f"array_compact(transform(turns, (turn, i) -> IF(turn.trained, {span}, NULL))) loss_spans",
    )


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text was made from."""
    role_opener, role_closer, other_closer = _CUSTOM_ROLE_MARKERS
    closers = "|".join(
        map(
            re.escape, (*(closer for _, closer in _ROLE_MARKERS.values()), other_closer)
        )
    )

    def turn(role: Column, text: Column) -> Column:
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    def read(piece: Column) -> Column:
        marked = (
            F.when(
                piece.startswith(opener),
                turn(F.lit(role), _strip_prefix(piece, opener)),
            )
            for role, (opener, _) in _ROLE_MARKERS.items()
        )
        spelt = F.split(_strip_prefix(piece, role_opener), re.escape(role_closer))
        return F.coalesce(*marked, turn(F.get(spelt, 0), F.get(spelt, 1)))

    return F.transform(
        F.filter(F.split(formatted, closers), lambda piece: piece != ""), read
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Everything under the loss mask, unescaped and with nothing between the turns."""

    def covered(span: Column) -> Column:
        return unescape(
            F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(loss_spans, covered), "")


def _render_turn(turn: Column) -> Column:
    role, text = (
        escape(F.coalesce(turn[name], F.lit(""))) for name in ("role", "text")
    )
    marked = (
        F.when(turn["role"] == name, F.concat(F.lit(opener), text, F.lit(closer)))
        for name, (opener, closer) in _ROLE_MARKERS.items()
    )
    first, second, third = map(F.lit, _CUSTOM_ROLE_MARKERS)
    return F.struct(
        F.coalesce(*marked, F.concat(first, role, second, text, third)).alias("text"),
        turn["role"].eqNullSafe("assistant").alias("trained"),
    )


def _strip_prefix(piece: Column, opener: str) -> Column:
    return F.substr(piece, F.lit(len(opener) + 1))
