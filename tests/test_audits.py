"""Test audits on small synthetic tables against hand-computed expected rows."""

import json
from datetime import datetime, timedelta

from tests.helpers import assert_same_rows, create_df
from tillworks.plans.catalog.audits import output_conflicts, path_usage
from tillworks.plans.runs.capacity import cluster_usage, audit_task_timeouts
from tillworks.plans.runs.monitor import jobs_to_resume
from tillworks.plans.runs.outcomes import resolved_runs
from tillworks.plans.sales.audits import delivery_duplicates, late_arriving_sales
from tillworks.plans.sales.summaries import (
    compute_threshold_sensitivity,
    get_top_customers_per_product,
)
from tillworks.sources.documents import (
    parse_mappings,
    deduplicate_entries_with_position,
)
from tillworks.sources.tables import FILES_SCHEMA, SCHEMAS

NOON = datetime(2025, 1, 6, 12)
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)


def create_specs_df(spark, **tasks):
    return create_df(
        spark,
        [(name, json.dumps({"tasks": job_tasks})) for name, job_tasks in tasks.items()],
        "name string, spec string",
    )


def test_job_with_any_unfinished_or_successful_run_is_not_resumed(spark):
    attempts = {
        "open earlier": ["ACTIVE", "FAILED"],
        "unpolled": ["UNPOLLED", "TIMEOUT"],
        "twice bad": ["FAILED", "TIMEOUT"],
        "done": ["SUCCESS", "FAILED"],
        "never started": [],
    }
    body = json.dumps({name: 10 + n for n, name in enumerate(attempts)})
    entries = deduplicate_entries_with_position(
        parse_mappings(create_df(spark, [("m", body), ("unused", body)], FILES_SCHEMA))
    )
    runs = create_df(
        spark,
        [
            ("m", name, n, NOON + n * DAY, outcome)
            for name in attempts
            for n, outcome in enumerate(attempts[name])
        ],
        "mapping_file string, name string, run_id bigint, launched_ts timestamp_ntz, outcome string",
    )
    expected = [
        ("m", "twice bad", 12, 2, "TIMEOUT", 3),
        ("m", "never started", 14, 0, "NOT_LAUNCHED", 5),
    ]
    assert_same_rows(jobs_to_resume(entries, runs), expected)


def test_cluster_usage_counts_unfinished_run_until_last_poll(spark):
    runs = [
        ("a", 0, 60, "RUNNING"),
        ("a", 1, 6, "TERMINATED"),
        ("a", 54, 59, "TERMINATED"),
    ]
    runs += [
        ("b", 0, 10, "TERMINATED"),
        ("b", 30, 31, "RUNNING"),
        ("c", 5, 5, "RUNNING"),
    ]
    polls = [
        (
            run_id,
            seq,
            NOON + minute * MINUTE,
            {"life_cycle_state": state},
            None,
            {"cluster_id": cluster},
        )
        for run_id, (cluster, start, end, last_state) in enumerate(runs)
        for seq, (minute, state) in enumerate([(start, "RUNNING"), (end, last_state)])
    ]
    expected = [
        ("a", 3, 2, 3600.0, 0.0),
        ("b", 2, 1, 660.0, 1200.0),
        ("c", 1, 1, 0.0, 0.0),
    ]
    assert_same_rows(
        cluster_usage(resolved_runs(create_df(spark, polls, SCHEMAS["run_polls"]))),
        expected,
    )


def test_task_timeout_audit_checks_run_durations_and_runner_timeout(spark):
    timeouts = {
        "no_limit": [60, 0],
        "outlasts_runner": [7000, 201],
        "tight": [60, 40],
        "ok": [101],
        "untested": [9],
    }
    specs = create_specs_df(
        spark,
        **{
            name: [{"timeout_seconds": n} for n in seconds]
            for name, seconds in timeouts.items()
        }
    )
    jobs = create_df(
        spark,
        [(name, n) for n, name in enumerate(timeouts)],
        "name string, job_id bigint",
    )
    runs = create_df(
        spark,
        [(2, 80.0), (2, 5.0), (3, 80.0), (4, None)],
        "job_id bigint, duration_s double",
    )
    assert_same_rows(
        audit_task_timeouts(jobs, specs, runs).select("name", "verdict"),
        zip(timeouts, timeouts),
    )


def test_paths_are_classified_by_writer_and_reader_counts(spark):
    def make_task(input_path, output_path):
        return {
            "notebook_task": {
                "base_parameters": {
                    "input_path": input_path,
                    "output_path": output_path,
                }
            }
        }

    tasks_without_input = [make_task("", "out"), make_task(None, "x")]
    specs = create_specs_df(
        spark,
        a=[make_task("raw", "clean")] * 2,
        b=[make_task("clean", "out")],
        c=tasks_without_input,
    )
    expected = [
        ("raw", 0, 1, "external"),
        ("clean", 1, 1, "linked"),
        ("out", 2, 0, "contested"),
        ("x", 1, 0, "unread"),
    ]
    assert_same_rows(path_usage(specs), expected)
    assert_same_rows(output_conflicts(specs), [("out", "b", 2), ("out", "c", 2)])


def test_duplicates_late_arrivals_and_thresholds_across_two_deliveries(spark):
    early = (1, "a", 60.0, NOON)
    late = (2, "b", 20.0, NOON + 3 * DAY)
    undated = (9, "c", 70.0, None)
    rows = [
        (*early, 1, 0),
        (*early, 2, 0),
        (*late, 2, 1),
        (*late, 2, 1),
        (*undated, 2, 2),
    ]
    sales = create_df(spark, rows, SCHEMAS["ventas"])
    customers = create_df(spark, [(1,), (1,), (2,)], SCHEMAS["clientes"])
    assert_same_rows(delivery_duplicates(sales), [(1, 1, 1, 0, 0), (2, 4, 2, 1, 1)])
    assert_same_rows(
        late_arriving_sales(sales),
        [(0, 2, 3, 60.0), (3, 1, 1, 60.0), (None, 1, 1, 70.0)],
    )
    expected = [(20.0, 6, 2, 280.0), (21.0, 4, 1, 240.0), (61.0, 0, 0, 0.0)]
    assert_same_rows(
        compute_threshold_sensitivity(sales, customers, [20, 21, 61]), expected
    )


def test_totals_are_rounded_half_up_only_once(spark):
    amounts = {
        1: [50.00499996],
        2: [50.005],
        3: [50.001, 50.002, 50.002],
        4: [float("inf"), 60.0],
        5: [1e30],
    }
    sales = create_df(
        spark,
        [
            (customer_id, "a", amount)
            for customer_id in amounts
            for amount in amounts[customer_id]
        ],
        SCHEMAS["ventas"],
    )
    top_customers = get_top_customers_per_product(
        sales, create_df(spark, zip(amounts), SCHEMAS["clientes"])
    )
    assert dict(top_customers.select("id", "total_monto").collect()) == {
        1: 50.0,
        2: 50.01,
        3: 150.01,
        4: float("inf"),
        5: 1e30,
    }
