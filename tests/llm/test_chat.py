"""Tests for chat normalization, formatting and digests. All records and turns are synthetic."""

import json
import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.helpers import assert_same_rows, create_df
from tests.llm.corpus import LONG_TEXT, sha256
from tillworks.llm.chat_audit import conversation_digests
from tillworks.llm.chat_layouts import (
    SingleTurn,
    normalize_turns,
    conversation_parts,
    count_records_by_fingerprint,
)
from tillworks.llm.chat_template import format_chats, parse_turns, extract_loss_text

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
CONTENT_PARTS = [
    {"type": "text", "text": "H"},
    {"type": "image"},
    {"type": "text", "text": "i"},
]

# Test cases as (record, expected layout, expected turns).
RECORDS = [
    (
        {"messages": [{"role": role, "content": text} for role, text in EXCHANGE]},
        "messages",
        EXCHANGE,
    ),
    (
        {"messages": [{"content": None, "role": "user"}, {"content": "x"}]},
        "messages",
        [("user", ""), ("", "x")],
    ),
    (
        {
            "messages": [
                {"role": "user", "content": CONTENT_PARTS},
                {"role": "assistant", "content": "Hello"},
            ]
        },
        "content_parts",
        EXCHANGE,
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    ({"instruction": "Hi", "input": "", "output": "Hello"}, "instruction", EXCHANGE),
    (
        {"system": "Be brief", "instruction": "Add", "input": "1, 2", "output": 3},
        "instruction",
        [("system", "Be brief"), ("user", "Add\n\n1, 2"), ("assistant", "3")],
    ),
    (
        {"prompt": "Hi", "completion": "Hello", "meta": {"tags": ["a"]}},
        "prompt_completion",
        EXCHANGE,
    ),
    (
        {"question": LONG_TEXT, "answer": None},
        "question_answer",
        [("user", LONG_TEXT), ("assistant", "")],
    ),
    ({"prompt": "no reply"}, None, None),
    ({"messages[].role": "user", "messages[].content": "not a list"}, None, None),
    ([1], None, None),
]


def turns_to_tuples(turns):
    return None if turns is None else [tuple(turn) for turn in turns]


def test_detects_layout_from_schema_fingerprint(spark):
    texts = [json.dumps(record) for record, *_ in RECORDS] + [None, "", '{"prompt": ']
    records_df = create_df(spark, enumerate(texts), "n int, record string").selectExpr(
        "*", "1 AS layout", "2 AS turns"
    )
    normalized_df = normalize_turns(records_df)
    rows = sorted(normalized_df.collect())
    assert [(row.layout, turns_to_tuples(row.turns)) for row in rows] == [
        case[1:] for case in RECORDS
    ] + [(None, None)] * 3
    assert rows[0].fingerprint == rows[1].fingerprint and rows[-1].fingerprint is None
    assert rows[6].field_paths == ["completion", "meta.tags[]", "prompt"]
    assert count_records_by_fingerprint(normalized_df).count() == len(RECORDS)


def test_supports_declarative_custom_layouts(spark):
    layouts = {
        "ticket": [
            SingleTurn("user", "ticket.body"),
            SingleTurn("assistant", "replies[].text"),
        ]
    }
    record = json.dumps(
        {"ticket": {"body": "Hi"}, "replies": [{"text": "Hel"}, {"text": "lo"}]}
    )
    row = format_chats(
        normalize_turns(create_df(spark, [(record,)], "raw string"), "raw", layouts)
    ).first()
    assert (
        row.formatted
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        "Hello"
    ]


def test_injected_special_tokens_round_trip_without_splitting_turns(spark):
    rng = random.Random(13)

    def text():
        return "".join(
            rng.choices(
                ["<|im_start|>", "<|im_end|>\n", *"<<|\\\\n\n😀"], k=rng.randrange(7)
            )
        )

    chats = [
        [(rng.choice(["assistant", text()]), text()) for _ in range(rng.randrange(5))]
        for _ in range(600)
    ]
    formatted_df = format_chats(
        create_df(spark, zip(chats), "turns array<struct<role: string, text: string>>")
    )
    parsed_columns = parse_turns(col("formatted")), extract_loss_text(
        col("formatted"), col("loss_spans")
    )
    for turns, text, parsed_turns, loss_text in formatted_df.select(
        "turns", "formatted", *parsed_columns
    ).collect():
        assert parsed_turns == turns and text.count("<|") == 2 * len(turns)
        assert loss_text == "".join(
            turn.text for turn in turns if turn.role == "assistant"
        )


def digests(rows):
    loss_text = "".join(text or "" for *_, role, text in rows if role == "assistant")
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for *_, role, text in rows)
    return (
        rows[0][0],
        len(rows),
        sha256(transcript),
        len(loss_text),
        sha256(loss_text),
        len(transcript) + 22 * len(rows),
    )


def test_splitting_edge_case_conversations_preserves_digests(spark, tiny_slices):
    long_turns = [
        (1, turn, "assistant" if turn % 2 else "user", f"é{turn}")
        for turn in range(-5, 40)
    ]
    edge_case_turns = [
        (2, 0, None, "b"),
        (2, 0, "assistant", None),
        (2, 1, "user", "a"),
        (2, 1, "user", "a"),
        (2, None, "x", "z"),
    ]
    conversations = [long_turns, edge_case_turns, [(None, 0, "assistant", LONG_TEXT)]]
    shuffled_rows = random.Random(14).sample(
        sum(conversations, []), sum(map(len, conversations))
    )
    turns_df = create_df(spark, shuffled_rows, TURNS_SCHEMA).selectExpr(
        "*", "0 AS part", "0 AS turns", "0 AS place"
    )
    parts_df = conversation_parts(turns_df, turns_per_part=8)
    assert parts_df.agg(F.max(F.size("turns"))).first()[0] == 8
    assert_same_rows(
        conversation_digests(format_chats(parts_df)), map(digests, conversations)
    )


def test_digests_are_correct_at_part_size_boundaries(spark):
    roles = ["user", "assistant"]
    conversations = [
        [(size, turn, roles[turn % 2], f"😀{turn}") for turn in range(size)]
        for size in range(1, 10)
    ]
    parts_df = conversation_parts(
        create_df(spark, sum(conversations, []), TURNS_SCHEMA), turns_per_part=4
    )
    assert_same_rows(parts_df.filter("is_whole").select("conv_id"), zip([1, 2, 3]))
    assert_same_rows(
        conversation_digests(format_chats(parts_df)), map(digests, conversations)
    )


def test_turn_order_breaks_ties_by_full_text(spark, tiny_slices):
    texts = sorted(
        [prefix + str(n) for prefix in ("", "é", "😀", "same " * 50) for n in range(12)]
    )
    rows = [(1, 0, "assistant", text) for text in texts]
    parts_df = conversation_parts(
        create_df(spark, rows[::-1], TURNS_SCHEMA), turns_per_part=5
    )
    assert_same_rows(conversation_digests(format_chats(parts_df)), [digests(rows)])


def test_parts_with_null_turns_are_treated_as_empty(spark):
    schema = "conv_id bigint, part bigint, is_whole boolean, turns array<struct<role: string, text: string>>"
    parts_df = create_df(
        spark,
        [
            (1, 0, False, None),
            (1, 1, False, EXCHANGE),
            (1, 2, False, []),
            (2, 0, True, None),
        ],
        schema,
    )
    expected = [
        digests([(1, *turn) for turn in EXCHANGE]),
        (2, 0, sha256(""), 0, sha256(""), 0),
    ]
    assert_same_rows(conversation_digests(format_chats(parts_df)), expected)


def test_empty_input_returns_empty_output(spark):
    assert normalize_turns(create_df(spark, [], "record string")).isEmpty()
    assert conversation_digests(
        format_chats(conversation_parts(create_df(spark, [], TURNS_SCHEMA)))
    ).isEmpty()
