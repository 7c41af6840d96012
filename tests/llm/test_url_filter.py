"""URL filter tests. All URLs, usernames and filter lists are synthetic."""

import random
from datetime import datetime, timedelta

from tests.helpers import (
    assert_same_rows,
    assert_scalable,
    create_df,
    get_executed_plan,
)
from tillworks.llm.url_filter import (
    ACTIONS,
    classify_captures,
    build_validity_intervals,
)

ENTRIES_SCHEMA = "list_name string, pattern string, action string, listed_at timestamp_ntz, expires_at timestamp_ntz"
CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"


def timestamp_at_hour(n):
    return datetime(2025, 3, 29) + timedelta(hours=n)


def run_url_filter(spark, captures, entries):
    captures_df = create_df(spark, captures, CAPTURES_SCHEMA).selectExpr(
        "*", "1 AS fetch", "2 AS ruling", "3 AS verdict", "4 AS day"
    )
    return classify_captures(
        captures_df, build_validity_intervals(create_df(spark, entries, ENTRIES_SCHEMA))
    )


def test_captures_match_entries_valid_at_fetch_time(spark):
    entries = [
        ("spam", "Bad.example", "block", timestamp_at_hour(10)),
        ("spam", "bad.example", "block", timestamp_at_hour(10)),
        ("spam", "http://www.bad.example./", "remove", timestamp_at_hour(50)),
        (
            "appeals",
            "bad.example/docs",
            "allow",
            timestamp_at_hour(20),
            timestamp_at_hour(30),
        ),
        (None, "old.example", "block", None),
        ("spam", "tie.example", "remove", timestamp_at_hour(1)),
        ("spam", "tie.example", "block", timestamp_at_hour(1)),
        ("trusted", "tie.example", "allow", timestamp_at_hour(1)),
        ("spam", "[::1]", "block", timestamp_at_hour(1)),
        ("spam", None, "block", timestamp_at_hour(1)),
        ("spam", "fine.example", None, timestamp_at_hour(1)),
    ]
    expected = [
        ("http://bad.example", timestamp_at_hour(10 - 1e-6), "unlisted"),
        ("http://bad.example", timestamp_at_hour(10), "blocked"),
        ("http://bad.example", timestamp_at_hour(10), "blocked"),
        ("http://bad.example", timestamp_at_hour(50), "unlisted"),
        ("http://bad.example", None, "unlisted"),
        (
            " HTTPS://someone@a.b.BAD.example.:8080/x?y#z",
            timestamp_at_hour(49),
            "blocked",
        ),
        ("https://notbad.example/bad.example", timestamp_at_hour(20), "unlisted"),
        ("https://bad.example@fine.example/", timestamp_at_hour(20), "unlisted"),
        ("https://www.bad.example//docs/a", timestamp_at_hour(26.5), "allowed"),
        ("https://bad.example/docs?page=2", timestamp_at_hour(30), "blocked"),
        ("https://bad.example/docsets", timestamp_at_hour(25), "blocked"),
        ("https://" + "a." * 20_000 + "old.example" + "/b" * 20_000, None, "blocked"),
        ("old.example", datetime(1960, 1, 1), "blocked"),
        ("//tie.example", timestamp_at_hour(2), "blocked"),
        ("http://[::1]:80/", timestamp_at_hour(2), "blocked"),
        *[
            (url, timestamp_at_hour(20), "invalid")
            for url in (
                None,
                "",
                "http://",
                "/docs",
                "not a url",
                "mailto:a@bad.example",
            )
        ],
    ]
    result_df = run_url_filter(spark, expected, entries)
    assert_scalable(get_executed_plan(result_df))
    assert_same_rows(result_df.select("url", "fetched_at", "verdict"), expected)
    allowed_df = result_df.filter("verdict = 'allowed'").select(
        "list_name", "pattern", "kept", "fetch", "day"
    )
    assert_same_rows(allowed_df, [("appeals", "bad.example/docs", True, 1, 4)])


def test_hot_host_with_long_history_matches_sequential_replay(spark, tiny_slices):
    rng = random.Random(15)
    hosts = ["hot.example"] * 5 + ["a.hot.example", "b.example"]
    entries = [
        ("spam", rng.choice(hosts), rng.choice(ACTIONS), timestamp_at_hour(n))
        for n in rng.sample(range(400), 200)
    ]
    captures = [
        (rng.choice(hosts), timestamp_at_hour(rng.randrange(-10, 410)))
        for _ in range(500)
    ]

    def get_expected_verdict(host, fetched_at):
        latest_actions = {
            pattern: action
            for _, pattern, action, listed_at in sorted(entries, key=lambda row: row[3])
            if listed_at <= fetched_at
        }
        active_actions = [
            latest_actions[domain]
            for domain in (host, host.partition(".")[2])
            if latest_actions.get(domain, "remove") != "remove"
        ]
        return active_actions[0] + "ed" if active_actions else "unlisted"

    result_df = run_url_filter(spark, captures, entries).select(
        "url", "fetched_at", "verdict"
    )
    assert_same_rows(
        result_df, [(*capture, get_expected_verdict(*capture)) for capture in captures]
    )


def test_interval_boundaries_are_exact_from_one_microsecond_to_decades(
    spark, tiny_slices
):
    microsecond = timedelta(microseconds=1)
    start = datetime(1969, 12, 31, 23, 59, 59, 999_993)
    end_by_host = {
        f"h{n}.example": start + n * microsecond
        for bits in range(1, 51)
        for n in (2**bits - 1, 2**bits, 2**bits + 1)
    }
    entries = [("spam", host, "block", start, end) for host, end in end_by_host.items()]
    expected = [
        (host, fetched_at, "blocked" if start <= fetched_at < end else "unlisted")
        for host, end in end_by_host.items()
        for fetched_at in (
            start - microsecond,
            start,
            start + (end - start) // 2,
            end - microsecond,
            end,
        )
    ]
    expected += [expected[1], (None, None, "invalid")] * 400
    assert_same_rows(
        run_url_filter(spark, expected, entries).select("url", "fetched_at", "verdict"),
        expected,
    )


def test_empty_tables_block_nothing(spark):
    assert [
        row.verdict
        for row in run_url_filter(
            spark, [("a.example", timestamp_at_hour(0))], []
        ).collect()
    ] == ["unlisted"]
    assert run_url_filter(
        spark, [], [("spam", "a.example", "block", timestamp_at_hour(0))]
    ).isEmpty()
