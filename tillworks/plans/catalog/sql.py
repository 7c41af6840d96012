"""DuckDB reference SQL for the catalog queries. The tests compare each query's result against its reference."""


def strict_json_object(text: str) -> str:
    """Build SQL that parses ``text`` as a JSON object, or NULL. Rejects trailing commas and NaN, which DuckDB accepts."""
    masked_json = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    return rf"""CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\s*\{{')
        AND NOT regexp_matches({masked_json}, '(?i),\s*[\]}}]|nan|inf') THEN {text}::JSON END"""


def string_at(document: str, path: str) -> str:
    """Build SQL that extracts the value at ``path`` if it is a JSON string."""
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN json_extract_string({document}, '{path}') END"


def integer_at(document: str, path: str) -> str:
    """Build SQL that extracts the value at ``path`` if it is a JSON integer that fits in a BIGINT."""
    value = f"try_cast(json_extract_string({document}, '{path}') AS BIGINT)"
    return f"CASE WHEN json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT') THEN {value} END"


LISTED_ENTRIES = """
SELECT page_no, pos, entry.job_id, entry.name, entry.settings.name AS settings_name
FROM (SELECT page_no, generate_subscripts(jobs, 1) - 1 AS pos, unnest(jobs) AS entry
      FROM (SELECT DISTINCT page_no, jobs FROM listing_pages))
"""

LISTING_SNAPSHOT = f"""
SELECT *, name IS NOT NULL AND coalesce(job_id, 0) <> 0 AS usable
FROM (SELECT page_no, pos, row_number() OVER (ORDER BY page_no, pos) AS entry_no, job_id,
             coalesce(nullif(settings_name, ''), nullif(name, '')) AS name
      FROM ({LISTED_ENTRIES}))
"""

LISTING_PREVIEW = f"""
SELECT entry_no, job_id, name, count(*) OVER () > 400 AS truncated FROM ({LISTING_SNAPSHOT}) QUALIFY entry_no <= 400
"""

USABLE_ENTRIES = (
    f"SELECT name, job_id, page_no, pos FROM ({LISTING_SNAPSHOT}) WHERE usable"
)

CATALOG = f"""
SELECT name, job_id FROM ({USABLE_ENTRIES})
QUALIFY row_number() OVER (PARTITION BY name ORDER BY page_no DESC, pos DESC) = 1
"""

CATALOG_PREVIEW = f"""
SELECT *, row_number() OVER (ORDER BY name) AS row_no, count(*) OVER () > 400 AS truncated
FROM ({CATALOG}) QUALIFY row_no <= 400
"""

JOBS_NAMED = f"SELECT * FROM ({CATALOG}) WHERE lower(name) = 'cierre diario'"
JOBS_CONTAINING = f"SELECT * FROM ({CATALOG}) WHERE contains(lower(name), 'campaña')"
JOBS_MATCHING = f"SELECT * FROM ({CATALOG}) WHERE regexp_matches(name, '^(carga|exporta)[ _-].*año', 'i')"
JOBS_IN_LIST = f"SELECT * FROM ({CATALOG}) WHERE lower(name) IN ('respaldo nocturno', 'limpieza semanal')"

SELECTED_JOBS = f"""
WITH picked AS ({JOBS_NAMED} UNION {JOBS_CONTAINING} UNION {JOBS_MATCHING} UNION {JOBS_IN_LIST})
SELECT * FROM ({CATALOG}) WHERE name IN (SELECT name FROM picked) OR NOT EXISTS (FROM picked)
"""

NAME_SELECTOR_MATCHES = f"""
SELECT selector, ignore_case, name, job_id
FROM (SELECT *, unnest(['equals', 'contains', 'regex', 'list']) AS selector
      FROM (SELECT *, unnest([true, false]) AS ignore_case FROM ({CATALOG})))
WHERE CASE selector
    WHEN 'equals' THEN if(ignore_case, lower(name) = 'cierre diario', name = 'Cierre Diario')
    WHEN 'contains' THEN contains(name, '0%')
    WHEN 'regex' THEN regexp_matches(if(ignore_case, lower(name), name), 'año[ _-](fiscal|[0-9]+)')
    ELSE if(ignore_case, lower(name) IN ('respaldo nocturno', 'limpieza semanal'),
            name IN ('respaldo nocturno', 'Limpieza Semanal')) END
"""

_SPEC_FILES = f"""
SELECT *, CASE WHEN ends_with(file_name, '.json') THEN nullif({string_at("parsed", "$.name")}, '') END AS name
FROM (SELECT *, {strict_json_object("document")} AS parsed
      FROM (SELECT *, regexp_replace(body, '^' || chr(65279), '') AS document FROM spec_files))
"""

NAMED_SPECS = (
    f"SELECT file_name, name, document FROM ({_SPEC_FILES}) WHERE name IS NOT NULL"
)

EFFECTIVE_SPECS = (
    f"FROM ({NAMED_SPECS}) QUALIFY file_name = max(file_name) OVER (PARTITION BY name)"
)

REPOSITORY_NAMES = f"SELECT DISTINCT name FROM ({_SPEC_FILES}) WHERE name IS NOT NULL AND document = body"

REPO_MANAGED_JOBS = f"FROM ({CATALOG}) WHERE lower(name) IN (SELECT lower(name) FROM ({REPOSITORY_NAMES}))"

JOBS_TO_RESET = f"FROM ({CATALOG}) WHERE name IN (SELECT name FROM ({NAMED_SPECS}))"

SELECTED_MANAGED_JOBS = f"FROM ({SELECTED_JOBS}) INTERSECT FROM ({REPO_MANAGED_JOBS})"

HANDOVER_ORDER = f"""
SELECT source, name, place, job_id AS listed_job_id
FROM (SELECT 'deploy' AS source, name, row_number() OVER (ORDER BY min(file_name)) AS place
      FROM ({NAMED_SPECS}) GROUP BY name
      UNION ALL
      SELECT 'listing', name, row_number() OVER (ORDER BY min(entry_no))
      FROM ({LISTING_SNAPSHOT}) WHERE usable GROUP BY name)
LEFT JOIN ({CATALOG}) USING (name)
"""

SPEC_FILE_STATUSES = f"""
SELECT file_name,
       CASE WHEN NOT ends_with(file_name, '.json') THEN 'ignored' WHEN parsed IS NULL THEN 'corrupt'
            WHEN name IS NULL THEN 'nameless' WHEN file_name < used_file THEN 'superseded' ELSE 'used' END AS status,
       name, used_file
FROM ({_SPEC_FILES}) LEFT JOIN (SELECT name, file_name AS used_file FROM ({EFFECTIVE_SPECS})) USING (name)
"""

SPEC_TASKS = f"""
SELECT name, task_no, {string_at("task", "$.task_key")} AS task_key,
       {string_at("task", "$.notebook_task.notebook_path")} AS notebook_path,
       {string_at("task", "$.notebook_task.base_parameters.input_path")} AS input_path,
       {string_at("task", "$.notebook_task.base_parameters.output_path")} AS output_path,
       {string_at("task", "$.existing_cluster_id")} AS existing_cluster_id,
       {integer_at("task", "$.timeout_seconds")} AS timeout_seconds
FROM (SELECT name, generate_subscripts(tasks, 1) - 1 AS task_no, unnest(tasks) AS task
      FROM (SELECT name, json_extract(document, '$.tasks[*]') AS tasks FROM ({EFFECTIVE_SPECS})))
"""

# New IDs use the initial hash value, which is correct unless two 60-bit hashes collide.
DEPLOYMENT = f"""
SELECT name, CASE WHEN file_name IS NULL THEN 'keep' WHEN c.job_id IS NULL THEN 'create' ELSE 'reset' END AS action,
       c.job_id AS listed_job_id, coalesce(c.job_id, ('0x' || left(md5(name), 15))::BIGINT) AS job_id,
       file_name, document AS spec
FROM ({CATALOG}) c FULL JOIN ({EFFECTIVE_SPECS}) USING (name)
"""

DEPLOYMENT_PLAN = f"SELECT name, action, job_id, file_name FROM ({DEPLOYMENT})"

PLANNED_CHANGES = f"""
SELECT rpad(action, 7, ' ') || name || ' -> ' || job_id AS line FROM ({DEPLOYMENT}) WHERE action <> 'keep'
"""

MAPPING_ENTRIES = f"""
SELECT file_name, name, {integer_at("value", "$")} AS job_id
FROM (SELECT file_name, unnest(json_keys(parsed)) AS name, unnest(json_extract(parsed, '$.*')) AS value,
             generate_subscripts(json_keys(parsed), 1) AS place
      FROM (SELECT file_name, {strict_json_object("body")} AS parsed FROM mapping_files))
QUALIFY place = max(place) OVER (PARTITION BY file_name, name)
"""

STALE_MAPPING_AUDIT = f"""
WITH jobs AS ({CATALOG})
SELECT file_name, name, m.job_id, c.job_id AS catalog_job_id,
       CASE WHEN m.job_id IS NULL THEN 'no_id' WHEN m.job_id = c.job_id THEN 'current'
            WHEN c.job_id IS NOT NULL THEN 'replaced' WHEN m.job_id IN (SELECT job_id FROM jobs) THEN 'renamed'
            ELSE 'gone' END AS status
FROM ({MAPPING_ENTRIES}) m LEFT JOIN jobs c USING (name)
"""

MAPPING_HISTORY = f"""
WITH marked AS (
    SELECT *, job_id IS DISTINCT FROM lag(job_id) OVER (PARTITION BY name ORDER BY file_name) AS changes
    FROM ({MAPPING_ENTRIES}) WHERE job_id IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (changes) OVER (PARTITION BY name ORDER BY file_name) AS version_no FROM marked)
SELECT name, version_no, job_id, min(file_name) AS first_file, max(file_name) AS last_file, count(*) AS n_files,
       version_no = max(version_no) OVER (PARTITION BY name) AS is_current
FROM numbered GROUP BY name, version_no, job_id
"""

SHADOWED_JOBS = f"""
WITH jobs AS ({CATALOG})
SELECT name, e.job_id, c.job_id AS winner_job_id, count(*) AS n_listed, max(page_no) AS last_page_no,
       e.job_id IN (SELECT job_id FROM jobs) AS wins_elsewhere
FROM ({USABLE_ENTRIES}) e JOIN jobs c USING (name) WHERE e.job_id <> c.job_id GROUP BY name, e.job_id, c.job_id
"""

UNUSED_JOBS = f"""
SELECT name, job_id, last_launched_ts, name IN (SELECT name FROM ({NAMED_SPECS})) AS has_spec
FROM ({CATALOG})
LEFT JOIN (SELECT job_id, max(launched_ts) AS last_launched_ts FROM run_launches GROUP BY job_id) USING (job_id)
WHERE last_launched_ts IS NULL OR last_launched_ts < (SELECT max(launched_ts) FROM run_launches) - INTERVAL 30 DAY
"""

OUTPUT_PATH_CONFLICTS = f"""
SELECT output_path, name, count(*) OVER (PARTITION BY output_path) AS n_writers
FROM (SELECT DISTINCT output_path, name FROM ({SPEC_TASKS}) WHERE output_path <> '') QUALIFY n_writers > 1
"""

SPEC_PATH_USAGE = f"""
SELECT path, count(DISTINCT name) FILTER (path = output_path) AS n_writers,
       count(DISTINCT name) FILTER (path = input_path) AS n_readers,
       CASE WHEN n_writers = 0 THEN 'external' WHEN n_writers > 1 THEN 'contested'
            WHEN n_readers = 0 THEN 'unread' ELSE 'linked' END AS status
FROM (SELECT *, unnest([input_path, output_path]) AS path FROM ({SPEC_TASKS})) WHERE path <> '' GROUP BY path
"""
