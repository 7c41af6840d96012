"""DuckDB reference queries that the tests compare with each stream's output once all input is processed."""

from tillworks.plans.catalog.sql import DEPLOYMENT, NAMED_SPECS, USABLE_ENTRIES
from tillworks.plans.runs.sql import FAILED_RUNS, NUMBERED_POLLS, RUN_OUTCOMES

FINAL_RUN_OUTCOMES = (
    f"SELECT * EXCLUDE (result_state) FROM ({RUN_OUTCOMES}) WHERE outcome <> 'ACTIVE'"
)

FAILURE_ALERTS = (
    f"SELECT run_id, job_id, end_ts, result_state, excerpt FROM ({FAILED_RUNS})"
)

LATEST_RUN_STATUS = f"""
SELECT run_id, min(ts) AS start_ts, max(ts) AS last_ts, arg_max_null(life_cycle_state, n) AS life_cycle_state,
       arg_max_null(result_state, n) AS result_state, arg_min(cluster_id, n) AS cluster_id
FROM ({NUMBERED_POLLS}) GROUP BY run_id
"""

CATALOG_WITH_PAGES = f"""
SELECT name, job_id, page_no FROM ({USABLE_ENTRIES})
QUALIFY row_number() OVER (PARTITION BY name ORDER BY page_no DESC, pos DESC) = 1
"""

DEPLOYED_SPECS = f"""
SELECT name, listed_job_id, job_id, file_name, n_files
FROM ({DEPLOYMENT}) JOIN (SELECT name, count(*) AS n_files FROM ({NAMED_SPECS}) GROUP BY name) USING (name)
"""
