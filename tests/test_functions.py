import json
import random
import re
import zlib
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from tests import hostile, plain
from tests.helpers import assert_same_rows, create_df
from tillworks.functions import json_values
from tillworks.functions.amounts import apply_discount
from tillworks.functions.binary import (
    after_last_line_feed,
    count_line_feeds,
    crc_shift,
    is_base64,
    decode_utf8,
)
from tillworks.functions.names import (
    Selectors,
    name_contains,
    name_equals,
    name_in_list,
    name_regex,
)
from tillworks.functions.times import seconds_between
from tillworks.operators.selection import (
    distinct_names,
    select_by_name,
    semi_join_names,
    filter_by_threshold,
)

NAN = float("nan")


def names(spark, *values):
    return create_df(spark, [(value,) for value in values], "name string")


def column(df):
    return sorted(row[0] for row in df.collect())


def test_threshold_is_inclusive_and_drops_missing_amounts(spark):
    amounts = create_df(
        spark, [(49.99,), (50.0,), (50.01,), (None,), (NAN,), (0.0,)], "monto double"
    )
    assert column(filter_by_threshold(amounts, "monto")) == [50.0, 50.01]
    assert column(filter_by_threshold(amounts, "monto", 0)) == [0.0, 49.99, 50.0, 50.01]


def test_discount_applies_strictly_above_threshold(spark):
    amounts = create_df(
        spark, [(100.0,), (100.01,), (-5.0,), (None,), (NAN,)], "monto double"
    )
    assert_same_rows(
        amounts.select(apply_discount("monto")),
        [(100.0,), (90.009,), (-5.0,), (None,), (NAN,)],
    )


@pytest.mark.parametrize(
    ("selector", "value", "any_case", "same_case"),
    [
        (name_equals, "año", ["AÑO", "año"], ["año"]),
        (name_contains, "%", ["5%"], ["5%"]),
        (name_contains, "_", [], []),
        (name_regex, r"^\wño$", ["AÑO", "año"], ["año"]),
        (name_in_list, " a, ,B ", ["a", "b"], ["a"]),
        (name_in_list, " , ", [], []),
    ],
)
def test_name_selectors_with_and_without_ignore_case(
    spark, selector, value, any_case, same_case
):
    jobs = names(spark, "año", "AÑO", "ano", "5%", "a", " a", "b", "", None)
    assert column(jobs.filter(selector("name", value))) == any_case
    assert column(jobs.filter(selector("name", value, ignore_case=False))) == same_case


@pytest.mark.parametrize(
    ("selectors", "allowed", "on_no_match", "expected"),
    [
        (Selectors(), None, "none", ["a", "b", "c"]),
        (Selectors(equals="z"), None, "all", ["a", "b", "c"]),
        (Selectors(equals="z"), None, "none", []),
        (Selectors(equals="A", regex="b"), None, "all", ["a", "b"]),
        (Selectors(equals="z"), ["A"], "all", ["a"]),
        (Selectors(equals="b"), ["a"], "all", []),
        (Selectors(ignore_case=False), ["A"], "all", []),
    ],
)
def test_selection_unions_selectors_and_intersects_with_allowlist(
    spark, selectors, allowed, on_no_match, expected
):
    allowed = allowed and names(spark, *allowed)
    assert (
        column(
            select_by_name(
                names(spark, "a", "b", "c"), "name", selectors, allowed, on_no_match
            )
        )
        == expected
    )


def test_duplicate_allowlist_names_do_not_duplicate_rows(spark):
    assert column(
        semi_join_names(names(spark, "a", "b"), names(spark, "a", "A", "a"), "name")
    ) == ["a"]
    assert column(distinct_names(names(spark, "a", "a", "A", "", None), "name")) == [
        "A",
        "a",
    ]


def test_elapsed_time_ignores_daylight_saving(spark):
    dst_interval = datetime(2025, 3, 30, 1), datetime(2025, 3, 30, 4, 0, 0, 1)
    timestamps = create_df(spark, [dst_interval], "a timestamp_ntz, b timestamp_ntz")
    assert timestamps.select(seconds_between("a", "b")).first()[0] == 10800.000001


def test_json_parsing_is_as_strict_as_standard_library(spark):
    # Fuzz synthetic documents by mutating each at one random position.
    rng = random.Random(1)
    seeds = [
        json.dumps({"a": [1, -2.5e3, None, {"b": 'ñ\n"'}], "c": True}),
        json.dumps([{"a": 0}, "x", 10]),
    ]
    texts = hostile.EDGE_CASE_SALES_JSON + hostile.EDGE_CASE_JSON_OBJECTS
    for text in rng.choices(seeds, k=3000):
        pos = rng.randrange(len(text) + 1)
        texts.append(
            text[:pos]
            + rng.choice(["", *"{}[],:\"'\\/ \t\f\x00.0e-+N"])
            + text[pos + rng.randrange(2) :]
        )
    checks = [
        json_values.parse_strict_field("text", "c").isNotNull(),
        json_values.parse_strict_entries("text").isNotNull(),
        json_values.parse_strict_array("text").isNotNull(),
    ]
    expected = [
        (
            text,
            *[
                plain.parse_strict_json(text, root_type) is not None
                for root_type in (dict, dict, list)
            ],
        )
        for text in texts
    ]
    json_values.allow_duplicate_keys(spark)
    assert_same_rows(
        create_df(spark, [(text,) for text in texts], "text string").select(
            "text", *checks
        ),
        expected,
    )


def test_binary_functions_handle_invalid_utf8(spark):
    rng = random.Random(2)
    alphabet = b"\nA\x80\x9f\xa0\xbf\xc0\xc2\xe0\xed\xf0\xf4\xff"
    samples = [bytes(rng.choices(alphabet, k=rng.randrange(8))) for _ in range(3000)]
    df = create_df(spark, [(data,) for data in samples], "b binary")
    expected = [
        (data.decode(errors="replace"), data.count(b"\n"), data.rpartition(b"\n")[2])
        for data in samples
    ]
    assert_same_rows(
        df.select(decode_utf8("b"), count_line_feeds("b"), after_last_line_feed("b")),
        expected,
    )


def test_only_standard_padded_base64_is_accepted(spark):
    rng = random.Random(3)
    lengths = [rng.choice([4, 8, rng.randrange(10)]) for _ in range(20_000)]
    texts = [
        "".join(rng.choices("AAAAAQQQz9+/== \n-ñ", k=length)) for length in lengths
    ]
    base64_pattern = re.compile(
        "([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"
    )
    result = create_df(spark, zip(texts), "text string").select(
        "text", is_base64("text")
    )
    assert_same_rows(
        result, [(text, bool(base64_pattern.fullmatch(text))) for text in texts]
    )


def test_combined_chunk_crcs_match_crc_of_concatenated_bytes(spark):
    suffixes = [bytes(n) for n in (0, 1, 255, 256, 70_000, 20_000_000)]
    rows = [
        (zlib.crc32(b"head"), zlib.crc32(suffix), len(suffix)) for suffix in suffixes
    ]
    checksums = create_df(spark, rows, "a bigint, b bigint, n bigint")
    round_trip_shift = crc_shift(crc_shift(col("a"), col("n") + 2**50), lit(-(2**50)))
    direct_shift = crc_shift(col("a"), col("n"))
    result = checksums.select(
        direct_shift.bitwiseXOR(col("b")), round_trip_shift.bitwiseXOR(col("b"))
    )
    assert_same_rows(
        result, [(zlib.crc32(b"head" + suffix),) * 2 for suffix in suffixes]
    )
