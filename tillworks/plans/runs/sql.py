"""What the queries about runs return, in plain DuckDB SQL. The tests compare each query with its statement."""

from tillworks.plans.catalog.sql import (
    CATALOG,
    MAPPING_ENTRIES,
    SPEC_TASKS,
    EFFECTIVE_SPECS,
    integer_at,
    strict_json_object,
    string_at,
)

NUMBERED_POLLS = """
SELECT run_id, ts, state.life_cycle_state, state.result_state, run_page_url,
       nullif(cluster_instance.cluster_id, '') AS cluster_id, cluster_spec.new_cluster.cluster_log_conf AS conf,
       row_number() OVER (PARTITION BY run_id ORDER BY ts, seq) AS n,
       min(ts) OVER (PARTITION BY run_id) + INTERVAL 7200 SECOND AS deadline
FROM (SELECT DISTINCT * FROM run_polls)
"""

_RUNS = f"""
WITH polls AS ({NUMBERED_POLLS}),
deciding AS (
    FROM polls WHERE life_cycle_state = 'TERMINATED' AND ts <= deadline QUALIFY n = min(n) OVER (PARTITION BY run_id))
SELECT f.run_id,
       CASE WHEN d.result_state = 'SUCCESS' THEN 'SUCCESS' WHEN d.n IS NOT NULL THEN 'FAILED'
            WHEN (SELECT max(ts) FROM polls) > f.deadline THEN 'TIMEOUT' ELSE 'ACTIVE' END AS outcome,
       f.ts AS start_ts,
       coalesce(d.ts, CASE WHEN (SELECT max(ts) FROM polls) > f.deadline THEN f.deadline END) AS end_ts,
       d.result_state,
       (SELECT arg_min(p.cluster_id, p.n) FROM polls p
        WHERE p.run_id = f.run_id AND p.ts <= p.deadline AND p.n <= coalesce(d.n, p.n)) AS cluster_id,
       d.run_page_url
FROM polls f LEFT JOIN deciding d USING (run_id) WHERE f.n = 1
"""

LAUNCH_OUTCOMES = f"""
SELECT l.*, coalesce(outcome, 'UNPOLLED') AS outcome, cluster_id,
       CASE WHEN outcome = 'SUCCESS' THEN (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 END AS duration_s
FROM run_launches l LEFT JOIN ({_RUNS}) USING (run_id)
"""

FAILED_RUNS = f"""
SELECT *, left(body, 2000) AS excerpt
FROM ({_RUNS}) LEFT JOIN (SELECT DISTINCT * FROM run_outputs) USING (run_id) LEFT JOIN run_launches USING (run_id)
WHERE outcome = 'FAILED'
"""

RUN_OUTCOMES = f"SELECT * EXCLUDE (run_page_url) FROM ({_RUNS})"

RUN_LOG_PATHS = f"""
SELECT run_id, stream, cluster_id, rtrim(base, '/') || '/' || cluster_id || '/driver/' || stream AS log_path
FROM (SELECT run_id, cluster_id, unnest(['stdout', 'stderr']) AS stream,
             coalesce(nullif(conf.dbfs.destination, ''), nullif(conf.dbfs.path, ''),
                      nullif(conf.s3.destination, ''), nullif(conf.s3.path, ''),
                      nullif(conf.volumes.destination, ''), nullif(conf.volumes.path, ''), 'dbfs:/cluster-logs') AS base
      FROM (FROM ({NUMBERED_POLLS}) WHERE cluster_id IS NOT NULL QUALIFY n = min(n) OVER (PARTITION BY run_id)))
"""

LOG_LOCATIONS = (
    f"SELECT log_path, count(*) AS n_runs FROM ({RUN_LOG_PATHS}) GROUP BY log_path"
)

MONITORED_RUNS = f"""
SELECT mapping_file, name, run_id, job_id, outcome, cluster_id,
       CASE WHEN outcome = 'FAILED' THEN left(body, 2000) END AS excerpt
FROM ({LAUNCH_OUTCOMES}) LEFT JOIN (SELECT DISTINCT * FROM run_outputs) USING (run_id)
UNION ALL
SELECT file_name, name, NULL, job_id, 'NOT_LAUNCHED', NULL, NULL FROM ({MAPPING_ENTRIES}) m
WHERE NOT EXISTS (FROM run_launches l WHERE l.mapping_file = m.file_name AND l.name = m.name)
"""

JOBS_TO_RESUME = f"""
SELECT file_name AS mapping_file, m.name, m.job_id, count(run_id) AS n_attempts,
       coalesce(last(outcome ORDER BY launched_ts, run_id), 'NOT_LAUNCHED') AS last_outcome,
       list_position(json_keys(any_value(body)), m.name)::BIGINT AS place
FROM ({MAPPING_ENTRIES}) m JOIN mapping_files USING (file_name)
LEFT JOIN ({LAUNCH_OUTCOMES}) l ON l.mapping_file = m.file_name AND l.name = m.name
WHERE m.job_id IS NOT NULL AND file_name IN (SELECT mapping_file FROM run_launches)
GROUP BY file_name, m.name, m.job_id
HAVING count(*) FILTER (outcome IN ('SUCCESS', 'ACTIVE', 'UNPOLLED')) = 0
"""

RELEASE_REPORT = f"""
SELECT s.name, job_id AS listed_job_id, run_id, coalesce(outcome, 'NOT_LAUNCHED') AS outcome
FROM ({EFFECTIVE_SPECS}) s LEFT JOIN ({CATALOG}) USING (name) LEFT JOIN ({LAUNCH_OUTCOMES}) USING (job_id)
QUALIFY row_number() OVER (PARTITION BY s.name ORDER BY launched_ts DESC, run_id DESC) = 1
"""

FAILURE_EXCERPTS = f"""
SELECT run_id, result_state, run_page_url, excerpt, coalesce(length(body) > 2000, false) AS truncated
FROM ({FAILED_RUNS})
"""

FAILURE_REASONS = f"""
SELECT regexp_replace({string_at("parsed", "$.error")}, '[0-9]+', '#', 'g') AS reason,
       count(*) AS n_runs, count(DISTINCT job_id) AS n_jobs, max(end_ts) AS last_ts
FROM (SELECT *, {strict_json_object("body")} AS parsed FROM ({FAILED_RUNS})) GROUP BY reason
"""

TIMEOUT_CAUSES = f"""
SELECT run_id, arg_max(life_cycle_state, n) FILTER (ts <= deadline) AS last_state,
       (epoch_us(deadline) - epoch_us(max(ts) FILTER (ts <= deadline))) / 1e6 AS silent_s,
       min(ts) FILTER (life_cycle_state = 'TERMINATED') AS late_end_ts,
       arg_min_null(result_state, n) FILTER (life_cycle_state = 'TERMINATED') AS late_result
FROM ({NUMBERED_POLLS}) WHERE run_id IN (SELECT run_id FROM ({_RUNS}) WHERE outcome = 'TIMEOUT')
GROUP BY run_id, deadline
"""

RUN_STATE_SPANS = f"""
WITH marked AS (
    SELECT *, n = 1 OR life_cycle_state IS DISTINCT FROM lag(life_cycle_state) OVER in_run AS changes
    FROM ({NUMBERED_POLLS}) WINDOW in_run AS (PARTITION BY run_id ORDER BY n)),
numbered AS (SELECT *, count(*) FILTER (changes) OVER (PARTITION BY run_id ORDER BY n) AS span_no FROM marked)
SELECT run_id, span_no, life_cycle_state, min(ts) AS start_ts,
       coalesce(lead(min(ts)) OVER (PARTITION BY run_id ORDER BY span_no), max(ts)) AS end_ts, count(*) AS n_polls
FROM numbered GROUP BY run_id, span_no, life_cycle_state
"""

JOB_RELIABILITY = f"""
SELECT job_id, count(*) FILTER (outcome = 'SUCCESS') AS n_success, count(*) FILTER (outcome = 'FAILED') AS n_failed,
       count(*) FILTER (outcome = 'TIMEOUT') AS n_timeout,
       count(*) FILTER (outcome IN ('ACTIVE', 'UNPOLLED')) AS n_open,
       n_success / nullif(n_success + n_failed + n_timeout, 0) AS success_rate, avg(duration_s) AS mean_success_s
FROM ({LAUNCH_OUTCOMES}) GROUP BY job_id
"""

FAILURE_STREAKS = f"""
SELECT job_id, first(run_id ORDER BY launched_ts, run_id) AS first_run_id, min(launched_ts) AS started_ts,
       count(*) FILTER (outcome <> 'SUCCESS') AS n_runs, max(launched_ts) FILTER (outcome = 'SUCCESS') AS recovered_ts
FROM (SELECT *, count(*) FILTER (outcome = 'SUCCESS')
                    OVER (PARTITION BY job_id ORDER BY launched_ts DESC, run_id DESC) AS successes_from_here
      FROM ({LAUNCH_OUTCOMES}) WHERE outcome IN ('SUCCESS', 'FAILED', 'TIMEOUT'))
GROUP BY job_id, successes_from_here HAVING n_runs > 0
"""

HANDOVER_VERDICTS = f"""
WITH launches AS (
    SELECT *, row_number() OVER (PARTITION BY mapping_file ORDER BY launched_ts, run_id) AS n
    FROM ({LAUNCH_OUTCOMES}) WHERE mapping_file IS NOT NULL),
stops AS (FROM launches WHERE outcome IN ('FAILED', 'TIMEOUT') QUALIFY n = min(n) OVER (PARTITION BY mapping_file))
SELECT mapping_file, count(*) AS n_launches,
       count(*) FILTER (l.outcome = 'SUCCESS' AND (s.n IS NULL OR l.n < s.n)) AS n_passed,
       s.run_id AS stop_run_id, s.name AS stop_name, s.outcome AS stop_outcome,
       (CASE WHEN s.run_id IS NOT NULL THEN 1 WHEN bool_and(l.outcome = 'SUCCESS') THEN 0 END)::BIGINT AS exit_code
FROM launches l LEFT JOIN stops s USING (mapping_file) GROUP BY mapping_file, s.run_id, s.name, s.outcome
"""

JOB_CONCURRENCY_PEAKS = f"""
WITH lives AS (
    SELECT job_id, launched_ts, max(ts) AS last_ts FROM run_launches JOIN run_polls USING (run_id)
    GROUP BY run_id, job_id, launched_ts HAVING max(ts) > launched_ts),
peaks AS (
    SELECT job_id, count(*) AS n_runs,
           max((SELECT count(*) FROM lives b
                WHERE b.job_id = a.job_id
                  AND b.launched_ts <= a.launched_ts AND a.launched_ts < b.last_ts)) AS peak_runs
    FROM lives a GROUP BY job_id)
SELECT name, job_id, n_runs, peak_runs, {integer_at("document", "$.max_concurrent_runs")} AS max_concurrent_runs,
       coalesce(peak_runs > max_concurrent_runs, false) AS exceeded
FROM ({EFFECTIVE_SPECS}) JOIN ({CATALOG}) USING (name) JOIN peaks USING (job_id)
"""

TASK_TIMEOUT_AUDIT = f"""
SELECT name, job_id, allowed_s, longest_s,
       CASE WHEN allowed_s IS NULL THEN 'no_limit' WHEN allowed_s > 7200 THEN 'outlasts_runner'
            WHEN longest_s IS NULL THEN 'untested' WHEN longest_s < 0.8 * allowed_s THEN 'ok'
            ELSE 'tight' END AS verdict
FROM (SELECT name, CASE WHEN min(coalesce(timeout_seconds, 0)) > 0 THEN sum(timeout_seconds)::DOUBLE END AS allowed_s
      FROM ({SPEC_TASKS}) GROUP BY name)
JOIN ({CATALOG}) USING (name)
LEFT JOIN (SELECT job_id, max(duration_s) AS longest_s FROM ({LAUNCH_OUTCOMES}) GROUP BY job_id) USING (job_id)
"""

CLUSTER_USAGE = f"""
WITH runs AS (
    SELECT cluster_id, epoch_us(start_ts) AS start, epoch_us(coalesce(end_ts, last_ts)) AS stop
    FROM ({_RUNS}) JOIN (SELECT run_id, max(ts) AS last_ts FROM run_polls GROUP BY run_id) USING (run_id)
    WHERE cluster_id IS NOT NULL),
lives AS (
    SELECT *, max(stop) OVER (
               PARTITION BY cluster_id ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
    FROM runs WHERE start < stop),
loads AS (
    SELECT cluster_id,
           max((SELECT count(*) FROM lives b
                WHERE b.cluster_id = a.cluster_id AND b.start <= a.start AND a.start < b.stop)) AS peak_runs,
           sum(greatest(stop - greatest(start, busy_until), 0)) / 1e6 AS busy_s,
           sum(greatest(start - busy_until, 0)) / 1e6 AS idle_s
    FROM lives a GROUP BY cluster_id)
SELECT cluster_id, n_runs, coalesce(peak_runs, 1) AS peak_runs, coalesce(busy_s, 0) AS busy_s,
       coalesce(idle_s, 0) AS idle_s
FROM (SELECT cluster_id, count(*) AS n_runs FROM runs GROUP BY cluster_id) LEFT JOIN loads USING (cluster_id)
"""
