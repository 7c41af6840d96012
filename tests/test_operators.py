import math
import random
from itertools import groupby

import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests import plain
from tests.helpers import assert_same_rows, create_df
from tillworks.operators import keyed, routes
from tillworks.operators.graph import connected_components, find_roots
from tillworks.operators.joins import (
    colocate,
    inner_join,
    join_multiplicity,
    skewed_join,
)
from tillworks.operators.keyed import assign_ids, latest_by_key, preview, upsert_by_name
from tillworks.operators.lineage import compute_lineage
from tillworks.operators.ordered import OrderedGroups
from tillworks.operators.ranges import overlap_timeline, top_k_in_ranges
from tillworks.operators.similarity import join_within_one_edit
from tillworks.operators.sketches import exact_percentiles


def test_inner_join_matches_pandas_merge(spark):
    sales = [(1.0, "a"), (1.0, "b"), (None, "c"), (float("nan"), "d"), (9.0, "e")]
    customers = [(1, "x"), (1, "y"), (None, "z"), (4, "w")]
    left = create_df(spark, sales, "ref double, `a.b` string")
    right = create_df(spark, customers, "id bigint, `a.b` string")
    joined = inner_join(left, right, "ref", "id")
    left = pd.DataFrame(sales, columns=left.columns)
    right = pd.DataFrame(customers, columns=right.columns)
    merged = left.merge(right, left_on="ref", right_on="id")
    assert joined.columns == list(merged.columns)
    assert_same_rows(
        joined.select("`a.b_x`", "`a.b_y`"), merged[["a.b_x", "a.b_y"]].values
    )


@pytest.mark.parametrize(
    "kind, refs",
    [
        ("bigint", [1] * 40 + [None] * 30 + [0, 2, 9]),
        ("int", [0, 1, 1, None, 9]),
        ("double", [1.0] * 40 + [0.0, -0.0, 2.5, None, float("nan")]),
        ("bigint", []),
    ],
)
def test_colocated_join_matches_regular_join(spark, tiny_slices, kind, refs):
    ids = [1] * 20 + [None, None, 0, 2, 2, 4]
    left = create_df(spark, list(enumerate(refs)), f"`a.b` bigint, ref {kind}")
    right = create_df(spark, list(enumerate(ids)), "`a.b` bigint, id bigint")
    colocated = colocate(left, right, "ref", "id")
    for match_nulls in (False, True):
        joined, expected = (
            inner_join(*tables, "ref", "id", match_nulls)
            for tables in (colocated, (left, right))
        )
        assert joined.dtypes == expected.dtypes
        assert_same_rows(joined, expected)
    assert (
        sum(
            row.n_matches
            for row in join_multiplicity(*colocated, "ref", "id").collect()
        )
        == expected.count()
    )


def test_inner_join_null_matching_and_key_validation(spark):
    ids = create_df(spark, [(1,), (None,)], "id bigint")
    assert inner_join(ids, ids, "id", "id").count() == 2
    assert_same_rows(inner_join(ids, ids, "id", "id", match_nulls=False), [(1,)])
    with pytest.raises(TypeError):
        inner_join(ids, create_df(spark, [("1",)], "ref string"), "id", "ref")
    with pytest.raises(ValueError, match="ref"):
        inner_join(ids, ids, "id", "ref")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tiny_slices, how):
    rng = random.Random(3)
    rows = [(rng.choice([None, 1, 1, 2, rng.randrange(50)]), n % 7) for n in range(400)]
    skewed_df = create_df(spark, rows, "k bigint, v int").repartition(6)
    lookup_df = create_df(
        spark, [(None, "n"), (1, "a"), (1, "b"), (30, "c")], "k bigint, w string"
    )
    assert_same_rows(
        skewed_join(skewed_df, lookup_df, "k", how), skewed_df.join(lookup_df, "k", how)
    )


def test_salted_join_rejects_mismatched_key_types_and_unsupported_join_types(spark):
    ids = spark.range(3)
    with pytest.raises(TypeError, match="bigint"):
        skewed_join(ids, ids.select(col("id").cast("int")), "id")
    for options in ({"how": "full"}, {"how": "left", "both_sides": True}):
        with pytest.raises(ValueError):
            skewed_join(ids, ids, "id", **options)


@pytest.mark.parametrize("keys", [["k"], []])
def test_scans_and_spans_are_correct_across_slice_boundaries(spark, tiny_slices, keys):
    rng = random.Random(4)

    def make_random_row(n):
        key = rng.choice([None, "a", "a", f"k{rng.randrange(40)}"])
        return key, f"{rng.choice('aZ😀')}{n:03d}", rng.choice([None, 1, 1, 1, 5])

    rows = [make_random_row(n) for n in range(500)]
    df = create_df(spark, rows, "k string, o string, v int")
    groups = OrderedGroups(df, keys, "o")
    assert len(groups.cuts) > 10

    expected_scan, expected_spans = [], []
    for key in {row[0] for row in rows} if keys else [None]:
        group = sorted(row[1:] for row in rows if not keys or row[0] == key)
        values = [None, *[value for _, value in group], None]
        expected_scan += [
            (o, sum(filter(None, values[: i + 1])), values[i], values[i + 2])
            for i, (o, _) in enumerate(group)
        ]
        spans = [list(span) for _, span in groupby(group, key=lambda row: row[1])]
        for n, (span, next_span) in enumerate(zip(spans, [*spans[1:], [(None,)]]), 1):
            expected_spans.append(
                (n, span[0][1], span[0][0], span[-1][0], next_span[0][0], len(span))
            )

    v = col("v")
    assert_same_rows(
        groups.scan(df, {"sum": v}, {"before": v}, {"after": v}).drop("k", "v"),
        expected_scan,
    )
    assert_same_rows(
        groups.spans(df, "v").select(
            "span_no", "v", "first.o", "last.o", "next.o", "n_rows"
        ),
        expected_spans,
    )


def test_latest_by_key_keeps_latest_row_per_case_sensitive_key(spark):
    df = create_df(
        spark, [("a", 1), ("A", 2), ("a", 3), ("a", None)], "name string, n int"
    )
    assert_same_rows(latest_by_key(df, "name", "n"), [("a", 3), ("A", 2)])


@pytest.mark.parametrize(("n_rows", "truncated"), [(3, False), (4, True)])
def test_preview_is_truncated_only_when_limit_is_exceeded(spark, n_rows, truncated):
    assert_same_rows(
        preview(spark.range(n_rows), "id", 3), [(n, n + 1, truncated) for n in range(3)]
    )


def test_upsert_keeps_ids_and_replaces_whole_documents(spark):
    target = create_df(
        spark,
        [("a", 1, "old a"), ("b", 2, "old b")],
        "name string, id bigint, doc string",
    )
    source = create_df(
        spark,
        [("b", None, 1), ("c", "first", 2), ("c", "second", 3)],
        "name string, doc string, n int",
    )
    merged = {
        row.name: row
        for row in upsert_by_name(target, source, "name", "id", "n").collect()
    }
    assert [merged[name].action for name in "abc"] == ["keep", "reset", "create"]
    assert [merged[name].doc for name in "abc"] == ["old a", None, "second"]
    assert (merged["a"].id, merged["b"].id) == (1, 2) and merged["c"].id > 2


def test_assign_ids_retries_on_collision(spark, monkeypatch):
    original = keyed.derived_id
    monkeypatch.setattr(
        keyed,
        "derived_id",
        lambda name, attempt: original(name, attempt) % (4 if attempt == 0 else 10**6),
    )
    df = create_df(spark, [(name,) for name in "abcdef"], "name string")
    ids = [row.id for row in assign_ids(df, "name", "id", spark.range(1, 3)).collect()]
    assert len(set(ids) - {0, 1, 2}) == 6


def test_connected_components_handles_long_chain_hub_and_isolated_nodes(spark):
    chain_members = random.Random(5).sample(range(300), 300)
    chain = [
        (member, f"link {i + offset}")
        for i, member in enumerate(chain_members)
        for offset in (0, 1)
    ]
    edges = (
        chain
        + [(member, "hub") for member in range(1000, 1200)] * 2
        + [(-1, None), (-2, "own"), (5, None)]
    )
    assert_same_rows(
        connected_components(create_df(spark, edges, "m bigint, v string"), "m", "v"),
        plain.groups(edges),
    )


def test_find_roots_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = [(n, n - 1 if n else None) for n in range(1500)]
    cycles = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -4)]
    expected = [(n, 0, n) for n, _ in chain] + [(n, None, None) for n, _ in cycles]
    assert_same_rows(
        find_roots(create_df(spark, chain + cycles, "node bigint, parent bigint")),
        expected,
    )


@pytest.mark.parametrize("length", [1, 4, 5])
def test_find_roots_resolves_chains_ending_at_or_just_after_iteration_boundary(
    spark, tiny_slices, length
):
    nodes = create_df(
        spark,
        [(-1, -1), *[(n, n - 1 if n else None) for n in range(length)]],
        "node bigint, parent bigint",
    )
    assert_same_rows(
        find_roots(nodes), [(-1, None, None), *[(n, 0, n) for n in range(length)]]
    )


def test_lineage_counts_upstream_nodes_on_high_degree_paths_without_pairwise_join(
    spark,
):
    rng = random.Random(6)
    paths = ["hot"] * 25 + ["warm"] * 15 + [f"p{n}" for n in range(60)]
    reads, writes = (
        {f"n{n:03d}": set(rng.sample(paths, rng.randrange(3))) for n in range(150)}
        for _ in range(2)
    )
    for n in range(60):
        reads[f"c{n}"], writes[f"c{n}"] = {f"step {n}"}, {f"step {n + 1}"}
    accesses = [
        (node, path, side is writes)
        for side in (reads, writes)
        for node in side
        for path in side[node]
    ]
    nodes = create_df(spark, [(node,) for node in reads], "node string")
    result = compute_lineage(
        create_df(spark, accesses, "node string, path string, writes boolean"),
        nodes,
        busy_above=2,
    )
    assert_same_rows(result, plain.lineage(reads, writes))


def test_lineage_deduplicates_upstream_nodes_across_high_degree_paths(
    spark, tiny_slices
):
    rng = random.Random(21)
    paths = [f"p{n}" for n in range(14)]
    nodes = [f"n{n}" for n in range(150)]
    reads, writes = (
        {node: set(rng.sample(paths, rng.randrange(10))) for node in nodes}
        for _ in range(2)
    )
    accesses = [
        (node, path, side is writes)
        for side in (reads, writes)
        for node in nodes
        for path in side[node]
    ]
    accesses_df = create_df(spark, accesses, "node string, path string, writes boolean")
    result = compute_lineage(accesses_df, create_df(spark, zip(nodes), "node string"))
    expected = [
        (
            node,
            sum(bool(reads[node] & writes[other]) for other in nodes if other != node),
        )
        for node in nodes
    ]
    assert_same_rows(result.select("node", "n_feeders"), expected)


def test_deep_lineage_converges_in_far_fewer_iterations_than_levels(spark, monkeypatch):
    writes = {
        f"{side}{level}": {f"{side}{level}"} for side in "ab" for level in range(500)
    }
    reads = {
        node: {f"{side}{int(node[1:]) - 1}" for side in {"a", node[0]}}
        for node in writes
    }
    accesses = [
        (node, path, side is writes)
        for side in (reads, writes)
        for node in side
        for path in side[node]
    ]
    iterations = []
    original_next_pass = routes._next_pass
    monkeypatch.setattr(
        routes,
        "_next_pass",
        lambda *state: iterations.append(1) or original_next_pass(*state),
    )
    nodes = create_df(spark, zip(reads), "node string")
    result = compute_lineage(
        create_df(spark, accesses, "node string, path string, writes boolean"), nodes
    )
    assert_same_rows(result, plain.lineage(reads, writes))
    assert len(iterations) <= 12


def test_shortest_routes_handles_cycles_and_high_degree_vertices(spark):
    rng = random.Random(12)
    edges = [
        (rng.randrange(60), rng.randrange(60), rng.randrange(1, 4)) for _ in range(130)
    ]
    shortest = initial_routes = {0: (0, "b"), 1: (2, "a"), 99: (0, "c")}
    for target, origin, length in edges * 60:
        if origin in shortest:
            candidate = shortest[origin][0] + length, shortest[origin][1]
            shortest = shortest | {
                target: min(shortest.get(target, candidate), candidate)
            }
    result = routes.shortest_routes(
        create_df(spark, edges, "target int, origin int, length int"),
        create_df(
            spark,
            initial_routes.items(),
            "vertex int, route struct<depth: bigint, source: string>",
        ),
        few=3,
    )
    assert_same_rows(
        result.select("vertex", "route.*"),
        [(vertex, *route) for vertex, route in shortest.items()],
    )


def test_one_edit_join_handles_very_long_strings(spark):
    text = "".join(random.Random(13).choices("abñ", k=80_000))
    variants = [text[:40_000] + text[40_001:], text[2:], "x" + text]
    result = join_within_one_edit(
        create_df(spark, [(text,)], "l string"),
        create_df(spark, zip(variants), "r string"),
        "l",
        "r",
    )
    assert_same_rows(
        result.selectExpr("length(r)", "distance"), [(79_999, 1), (80_001, 1)]
    )


def test_one_edit_join_finds_every_pair_once(spark):
    rng = random.Random(7)
    left, right = (
        sorted({"".join(rng.choices("ab😀", k=rng.randrange(6))) for _ in range(120)})
        for _ in range(2)
    )
    result = join_within_one_edit(
        create_df(spark, zip(left), "l string"),
        create_df(spark, zip(right), "r string"),
        "l",
        "r",
    )
    assert_same_rows(
        result,
        [
            (a, b, int(a != b))
            for a in left
            for b in right
            if plain.is_within_one_edit(a, b)
        ],
    )


def test_overlap_timeline_counts_active_ranges_at_each_point(spark, tiny_slices):
    rng = random.Random(10)
    ranges = [
        (rng.choice("aab"), start, start + rng.randrange(-1, 9))
        for start in rng.choices(range(60), k=200)
    ]
    timeline = overlap_timeline(
        create_df(spark, ranges, "k string, start int, stop int"), "k", "start", "stop"
    )
    points = {
        (key, point)
        for key, start, stop in ranges
        if start < stop
        for point in (start, stop)
    }
    expected = [
        (
            key,
            point,
            sum(k == key and start <= point < stop for k, start, stop in ranges),
        )
        for key, point in points
    ]
    assert_same_rows(timeline.select("k", "since", "n_open"), expected)


def test_exact_percentiles_match_nearest_rank(spark, tiny_slices):
    rng = random.Random(11)
    groups = {
        key: sorted(rng.choices(range(80), k=size))
        for key, size in {None: 1, "a": 300, "b": 7}.items()
    }
    df = create_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "k string, v int",
    )
    expected = [
        (key, pct, len(values), values[math.ceil(len(values) * pct / 100) - 1])
        for key, values in groups.items()
        for pct in (1, 50, 100)
    ]
    assert_same_rows(exact_percentiles(df, "k", "v", [1, 50, 100]), expected)


def test_top_k_in_overlapping_ranges(spark):
    rng = random.Random(8)
    points = [
        (rng.choice("aab"), rank, rng.choice([256, rng.randrange(-3000, 3000)]))
        for rank in range(900)
    ]
    lower_bounds = [rng.randrange(-3500, 3000) for _ in range(150)] + [
        0,
        255,
        256,
        257,
        -256,
    ]
    widths = [0, 1, 15, 16, 255, 700, 6000]
    ranges = [
        (n, rng.choice("abc"), low, low + rng.choice(widths))
        for n, low in enumerate(lower_bounds)
    ]
    result = top_k_in_ranges(
        create_df(spark, points, "k string, rank bigint, at bigint"),
        create_df(spark, ranges, "id bigint, k string, low bigint, high bigint"),
        key="k",
        rank_by="rank",
        range_id="id",
        k=3,
        max_width=4096,
    )
    ranks_by_range = {
        n: [rank for k, rank, pos in points if k == key and low <= pos <= high]
        for n, key, low, high in ranges
    }
    expected = [(n, rank) for n, ranks in ranks_by_range.items() for rank in ranks[-3:]]
    assert_same_rows(result.select("id", "rank"), expected)
