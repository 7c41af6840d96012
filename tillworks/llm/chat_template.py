r"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

A turn is ``<|im_start|>ROLE\nTEXT<|im_end|>\n``. Roles and texts are escaped by inserting a backslash after every
``<`` that is followed by ``|`` or a backslash. This prevents control token injection and is fully reversible.
Turns are rendered independently, so the parts of a conversation can be rendered separately and concatenated.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    replace,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from tillworks.llm.chat_layouts import ASSISTANT

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ESCAPE = "<\\"
LINE_FEED_IN_ROLE = ESCAPE + "n"
SPANS_DDL = "array<struct<start: int, end: int>>"


def _escape(text: Column) -> Column:
    escaped = replace(coalesce(text, lit("")), lit(ESCAPE), lit(ESCAPE + "\\"))
    return replace(escaped, lit("<|"), lit(ESCAPE + "|"))


def _unescape(text: Column) -> Column:
    return replace(text, lit(ESCAPE), lit("<"))


def _format_turn(turn: Column) -> Column:
    role = replace(_escape(turn["role"]), lit("\n"), lit(LINE_FEED_IN_ROLE))
    header = concat(lit(TURN_START), role, lit("\n"))
    is_assistant = turn["role"] == ASSISTANT
    return struct(
        header.alias("head"),
        _escape(turn["text"]).alias("body"),
        is_assistant.alias("is_learned"),
    )


def _advanced(done: Column, piece: Column) -> Column:
    start = done["length"] + length(piece["head"])
    end = start + length(piece["body"])
    with_span = array_append(
        done["spans"], struct(start.alias("start"), end.alias("end"))
    )
    spans = when(piece["is_learned"], with_span).otherwise(done["spans"])
    return struct((end + len(TURN_END)).alias("length"), spans.alias("spans"))


def format_chats(chats: DataFrame) -> DataFrame:
    """Render each row's ``turns`` into ``formatted`` and ``loss_spans`` columns.

    Spans are zero-based, half-open code point ranges covering exactly the assistant's text. A null role or text is
    treated as empty. Empty ``turns`` produce an empty string, and null ``turns`` produce null.
    """
    pieces = transform("turns", _format_turn)
    rendered = transform(
        pieces, lambda piece: concat(piece["head"], piece["body"], lit(TURN_END))
    )
    initial_state = struct(
        lit(0).alias("length"), array().cast(SPANS_DDL).alias("spans")
    )
    spans = aggregate(pieces, initial_state, _advanced)["spans"]
    return chats.withColumns(
        {"formatted": array_join(rendered, ""), "loss_spans": spans}
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into its original (role, text) turns."""

    def parse_turn(rendered: Column) -> Column:
        role = substring_index(rendered, "\n", 1)
        body = substring(
            rendered,
            length(role) + 2,
            length(rendered) - length(role) - 1 - len(TURN_END),
        )
        role = _unescape(replace(role, lit(LINE_FEED_IN_ROLE), lit("\n")))
        return struct(role.alias("role"), _unescape(body).alias("text"))

    return transform(
        array_remove(split(formatted, re.escape(TURN_START)), ""), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text in the loss spans, unescaped and concatenated without a separator."""
    span_texts = transform(
        loss_spans,
        lambda span: formatted.substr(span["start"] + 1, span["end"] - span["start"]),
    )
    return array_join(transform(span_texts, _unescape), "")
