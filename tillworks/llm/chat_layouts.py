"""Normalise JSON training records with mixed layouts into canonical turns using schema fingerprinting.

A record's fingerprint is the hash of its leaf field paths, such as ``messages[].role``. Each fingerprint is
resolved once to the declarative layout that covers the most paths. Layouts are compiled into column expressions,
so Python only extracts the paths. No shuffle is required.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    size,
    struct,
    substring,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from xxhash import xxh3_128_hexdigest

from tillworks.functions import json_values
from tillworks.functions.columns import verbatim
from tillworks.functions.text import empty_as_null
from tillworks.llm.documents import with_struct_fields
from tillworks.llm.workers import map_slices
from tillworks.operators.ordered import OrderedGroups

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
TURNS_PER_PART = 256
# Processing cost of one turn relative to an ordinary row.
TURN_WEIGHT = 20
# Length of the text prefix used to choose split points in very large conversations. Sorting uses the full text.
CUT_CHARS = 32
MAX_CACHED_FINGERPRINTS = 100_000

# Aliases that some datasets use for the canonical roles.
SPEAKER_ROLES = (
    ("human", USER),
    ("gpt", ASSISTANT),
    ("bot", ASSISTANT),
    ("model", ASSISTANT),
)


def _text_at(value: Column, path: str) -> Column:
    """Extract the text at a path, concatenating across array elements for paths such as ``content[].text``."""
    array_path, separator, subpath = path.partition("[].")
    if separator:
        return array_join(
            transform(
                _list_at(value, array_path), lambda element: _text_at(element, subpath)
            ),
            "",
        )
    return try_variant_get(value, f"$.{path}", "string")


def _list_at(value: Column, path: str) -> Column:
    return coalesce(try_variant_get(value, f"$.{path}", "array<variant>"), array())


def _turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


@dataclass(frozen=True)
class SingleTurn:
    """A rule that extracts one turn with a fixed role. Text at each ``further`` path is appended after a blank line."""

    role: str
    path: str
    further: tuple[str, ...] = ()
    optional: bool = False

    @property
    def required_paths(self) -> set[str]:
        """The field paths a record must contain for this rule to apply."""
        return set() if self.optional else {self.path}

    @property
    def paths(self) -> set[str]:
        """All field paths this rule reads."""
        return {self.path, *self.further}

    def turns(self, record: Column) -> Column:
        """Return a single-turn array, or an empty array if the turn is optional and has no text."""
        text = concat_ws(
            "\n\n",
            *[
                empty_as_null(_text_at(record, path))
                for path in (self.path, *self.further)
            ],
        )
        turns = array(_turn(lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class TurnList:
    """A rule that extracts one turn per array element. Roles are unchanged unless mapped in ``renamed_roles``."""

    path: str
    role_field: str
    text_field: str
    renamed_roles: tuple[tuple[str, str], ...] = ()
    fallback_field: str | None = None

    @property
    def required_paths(self) -> set[str]:
        """The field paths a record must contain for this rule to apply."""
        return {
            f"{self.path}[].{field}" for field in (self.role_field, self.text_field)
        }

    @property
    def paths(self) -> set[str]:
        """All field paths this rule reads."""
        return self.required_paths | (
            {f"{self.path}[].{self.fallback_field}"} if self.fallback_field else set()
        )

    def turns(self, record: Column) -> Column:
        """Return the turns in source array order."""

        def extract_turn(element: Column) -> Column:
            role = _text_at(element, self.role_field)
            text = _text_at(element, self.text_field)
            if self.fallback_field:
                fallback_text = json_values.json_string(
                    json_values.get_member(element, f"$.{self.fallback_field}")
                )
                text = coalesce(empty_as_null(text), fallback_text)
            return _turn(
                coalesce(
                    *[when(role == old, new) for old, new in self.renamed_roles], role
                ),
                text,
            )

        return transform(_list_at(record, self.path), extract_turn)


Layouts = dict[str, Sequence[SingleTurn | TurnList]]

_SYSTEM_FIELD = SingleTurn(SYSTEM, "system", optional=True)
LAYOUTS: Layouts = {
    "content_parts": [
        _SYSTEM_FIELD,
        TurnList("messages", "role", "content[].text", fallback_field="content"),
    ],
    "messages": [_SYSTEM_FIELD, TurnList("messages", "role", "content")],
    "speakers": [
        _SYSTEM_FIELD,
        TurnList("conversations", "from", "value", SPEAKER_ROLES),
    ],
    "instruction": [
        _SYSTEM_FIELD,
        SingleTurn(USER, "instruction", ("input",)),
        SingleTurn(ASSISTANT, "output"),
    ],
    "prompt_completion": [
        _SYSTEM_FIELD,
        SingleTurn(USER, "prompt"),
        SingleTurn(ASSISTANT, "completion"),
    ],
    "prompt_response": [
        _SYSTEM_FIELD,
        SingleTurn(USER, "prompt"),
        SingleTurn(ASSISTANT, "response"),
    ],
    "question_answer": [
        _SYSTEM_FIELD,
        SingleTurn(USER, "question", ("context",)),
        SingleTurn(ASSISTANT, "answer"),
    ],
}


def _leaf_paths(value: object, path: str = "") -> Iterator[str]:
    if isinstance(value, dict):
        for key, child in value.items():
            # Quote non-identifier keys so they cannot be mistaken for nested paths.
            segment = key if key.isidentifier() else json.dumps(key)
            yield from _leaf_paths(child, f"{path}.{segment}" if path else segment)
    elif isinstance(value, list):
        for element in value:
            yield from _leaf_paths(element, path + "[]")
    else:
        yield path


def field_paths(record: bytes) -> list[str] | None:
    """Return the sorted distinct paths of a record's scalar values, including nulls, or None for invalid JSON."""
    try:
        return sorted(set(_leaf_paths(json.loads(record))))
    except (ValueError, RecursionError):
        return None


def select_best_layout(paths: Sequence[str], layouts: Layouts) -> str | None:
    """Return the layout covering the most paths among those with all required paths present. Ties go to the first."""
    present = set(paths)
    candidates = [
        name
        for name, rules in layouts.items()
        if all(rule.required_paths <= present for rule in rules)
    ]
    return max(
        candidates,
        key=lambda name: sum(len(rule.paths & present) for rule in layouts[name]),
        default=None,
    )


def _infer_record_schema(
    records: DataFrame, record_col: str, layouts: Layouts
) -> Column:
    layout_cache: dict[str, str | None] = {}

    def infer_schema(record: bytes) -> tuple:
        if (paths := field_paths(record)) is None:
            return None, None, None
        fingerprint = xxh3_128_hexdigest("\n".join(paths).encode())
        if fingerprint not in layout_cache:
            if len(layout_cache) >= MAX_CACHED_FINGERPRINTS:
                layout_cache.clear()
            layout_cache[fingerprint] = select_best_layout(paths, layouts)
        return paths, fingerprint, layout_cache[fingerprint]

    def infer_batch_schemas(texts: pa.Array) -> pa.Array:
        fields = [
            ("field_paths", pa.list_(pa.string())),
            ("fingerprint", pa.string()),
            ("layout", pa.string()),
        ]
        return pa.array(map(infer_schema, texts.to_pylist()), pa.struct(fields))

    texts = coalesce(verbatim(record_col), lit("")).cast("binary")
    return_type = "field_paths array<string>, fingerprint string, layout string"
    return map_slices(records.sparkSession, infer_batch_schemas, texts, return_type)


def normalize_turns(
    records: DataFrame, record_col: str = "record", layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Add ``field_paths``, ``fingerprint``, ``layout`` and ``turns``, an array of (role, text), to every row.

    A null role or text becomes an empty string. A record with no matching layout keeps its fingerprint but has null
    ``layout`` and ``turns``. All four columns are null if the record is null or invalid JSON.
    """
    json_values.allow_duplicate_keys(records.sparkSession)

    def to_turns(record: Column) -> Column:
        turns_by_layout = {
            name: concat(*[rule.turns(record) for rule in rules])
            for name, rules in layouts.items()
        }
        return coalesce(
            *[
                when(col("layout") == name, turns)
                for name, turns in turns_by_layout.items()
            ]
        )

    with_layout = with_struct_fields(
        records, _infer_record_schema(records, record_col, layouts)
    )
    return with_layout.withColumn(
        "turns", transform(array(try_parse_json(verbatim(record_col))), to_turns)[0]
    )


def count_records_by_fingerprint(normalized: DataFrame) -> DataFrame:
    """Count records per fingerprint in the output of ``normalize_turns`` to identify missing layouts."""
    return normalized.groupBy("fingerprint", "field_paths", "layout").count()


def conversation_parts(
    df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Group (conv_id, turn, role, text) rows into (conv_id, part, is_whole, turns), with turns as (role, text) arrays.

    Parts are zero-indexed and hold at most ``turns_per_part`` turns, so no task collects a very large conversation.
    ``is_whole`` marks a first part below that limit, which must be the only part. Every row is a turn, including
    duplicates. Null turn numbers sort last, ties are broken by role and then by text, and a null role or text
    becomes an empty string.
    """
    message = _turn(col("role"), col("text"))
    sort_keys = [
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        message["role"].alias("role"),
    ]
    prefix = substring(message["text"], 1, CUT_CHARS).alias("opening")
    keyed = df.select(
        "conv_id",
        *sort_keys,
        prefix,
        struct(*sort_keys, message["text"].alias("text")).alias("said"),
    )
    conversations = OrderedGroups(
        keyed, "conv_id", ["is_unnumbered", "turn", "role", "opening"], TURN_WEIGHT
    )
    parts = conversations.blocks(keyed, "said", turns_per_part).toDF(
        "conv_id", "part", "turns"
    )
    is_whole = (col("part") == 0) & (size("turns") < turns_per_part)
    turns = transform("turns", lambda turn: _turn(turn["role"], turn["text"]))
    return parts.select(
        "conv_id", "part", is_whole.alias("is_whole"), turns.alias("turns")
    )
