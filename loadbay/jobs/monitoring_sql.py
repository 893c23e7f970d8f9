"""DuckDB reference queries for the expected results of the catalog and run log jobs."""

from loadbay.jobs.tables_sql import DISTINCT_RUNS

# Parsed configs with their sources and targets. ``entries`` is null unless the config is a JSON
# array of objects.
_CONFIGS = """(
    SELECT job_id,
           json_extract(if(json_valid(config_text) AND regexp_matches(config_text, '^\\s*\\['),
                           config_text, NULL), '$[*]') AS items,
           if(len(list_filter(items, lambda e: json_type(e) <> 'OBJECT')) = 0, items, NULL)
               AS entries,
           list_filter(entries, lambda e: (e ->> 'type') = 'source') AS sources,
           list_filter(entries, lambda e: (e ->> 'type') = 'target') AS targets
    FROM job_configs
)"""

READ_CONFIG_ENDPOINTS = f"""
SELECT job_id, entry_no, e ->> 'type' AS endpoint_type, e ->> 'connectionType' AS connection_type,
       e ->> 'filePath' AS file_path, e ->> 'fileType' AS file_type, e ->> 'userName' AS user_name,
       e ->> 'serverDetails' AS server_details, e ->> 'dataBaseName' AS database_name,
       e ->> 'schemaName' AS schema_name, e ->> 'tableName' AS table_name,
       e ->> 'collection' AS collection_name
FROM (
    SELECT job_id, unnest(entries) AS e, generate_subscripts(entries, 1)::INTEGER AS entry_no
    FROM {_CONFIGS}
)
"""


def _is_missing_required_key(endpoint: str) -> str:
    return f"""list_bool_or(list_transform(
        CASE lower({endpoint} ->> 'connectionType')
            WHEN 'filesystem' THEN ['filePath', 'fileType']
            WHEN 'mysql' THEN ['userName', 'password', 'dataBaseName', 'tableName']
            WHEN 'mongodb'
                THEN ['userName', 'password', 'dataBaseName', 'serverDetails', 'collection']
            ELSE ['userName', 'password', 'dataBaseName', 'schemaName', 'tableName']
        END,
        lambda name: json_extract_string({endpoint}, name) IS NULL
    ))"""


CHECK_JOB_CONFIGS = f"""
WITH ends AS (
    SELECT *, coalesce(lower(sources[1] ->> 'connectionType'), '') AS source_kind,
           coalesce(lower(targets[1] ->> 'connectionType'), '') AS target_kind
    FROM {_CONFIGS}
)
SELECT job_id, CASE
    WHEN entries IS NULL THEN 'bad_json'
    WHEN len(sources) <> 1 THEN 'source_count'
    WHEN len(targets) <> 1 THEN 'target_count'
    WHEN source_kind NOT IN ('filesystem', 'postgresql', 'mysql', 'mongodb')
      OR target_kind NOT IN ('filesystem', 'postgresql', 'mysql', 'mongodb', 'awspostgresql')
        THEN 'bad_kind'
    WHEN {_is_missing_required_key("sources[1]")} OR {_is_missing_required_key("targets[1]")} THEN 'missing_key'
    WHEN source_kind = 'filesystem'
     AND lower(sources[1] ->> 'fileType') NOT IN ('csv', 'parquet', 'json') THEN 'bad_file_type'
    ELSE 'ok' END AS verdict
FROM ends
"""


def _dataset_name(endpoint: str) -> str:
    keys = (
        "filePath",
        "serverDetails",
        "dataBaseName",
        "schemaName",
        "tableName",
        "collection",
    )
    values = ", ".join(f"{endpoint} ->> '{key}'" for key in keys)
    return f"nullif(concat_ws('/', {values}), '')"


_LINEAGE_EDGES = f"""(
    SELECT job_id, {_dataset_name("sources[1]")} AS upstream, {_dataset_name("targets[1]")} AS downstream
    FROM {_CONFIGS} WHERE len(sources) = 1 AND len(targets) = 1
)"""

JOB_RUN_WAVES = f"""
WITH RECURSIVE jobs AS MATERIALIZED {_LINEAGE_EDGES},
waits AS MATERIALIZED (
    SELECT reader.job_id, writer.job_id AS awaited
    FROM jobs reader JOIN jobs writer ON writer.downstream = reader.upstream
), all_waits AS (
    SELECT * FROM waits
    UNION SELECT a.job_id, w.awaited FROM all_waits a JOIN waits w ON w.job_id = a.awaited
), stuck AS (
    SELECT job_id FROM all_waits
    WHERE awaited IN (SELECT job_id FROM all_waits WHERE job_id = awaited)
), levels AS (
    SELECT job_id, 0 AS wave FROM jobs WHERE job_id NOT IN (SELECT job_id FROM waits)
    UNION
    SELECT w.job_id, wave + 1 FROM levels JOIN waits w ON w.awaited = levels.job_id
    WHERE w.job_id NOT IN (SELECT job_id FROM stuck)
)
SELECT job_id, (SELECT count(*) FROM waits WHERE waits.job_id = jobs.job_id) AS waits_for,
       (SELECT max(wave) FROM levels WHERE levels.job_id = jobs.job_id) AS wave
FROM jobs
"""

DATASET_LINEAGE = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT upstream, downstream FROM {_LINEAGE_EDGES} WHERE upstream <> downstream
), chains AS (
    SELECT upstream, downstream, [upstream, downstream] AS visited FROM links
    UNION ALL
    SELECT chains.upstream, links.downstream, list_append(visited, links.downstream)
    FROM chains JOIN links ON links.upstream = chains.downstream
    WHERE NOT list_contains(visited, links.downstream)
)
SELECT upstream, downstream, (min(len(visited)) - 1)::INTEGER AS hops FROM chains GROUP BY ALL
"""

FAILED_LOAD_IMPACT = f"""
WITH failing AS (
    SELECT * FROM job_runs WHERE run_status IN ('succeeded', 'failed', 'killed')
    QUALIFY run_status <> 'succeeded'
        AND row_number() OVER (PARTITION BY job_id ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT job_id, run_id, started_at, jobs.downstream AS dataset, count(hops) AS datasets_behind,
       coalesce(max(hops), 0) AS farthest_hops
FROM failing JOIN {_LINEAGE_EDGES} jobs USING (job_id)
LEFT JOIN ({DATASET_LINEAGE}) lineage ON lineage.upstream = jobs.downstream
GROUP BY ALL
"""

INGEST_ALERTS = f"""
WITH runs AS (
    SELECT *, (epoch_us(finished_at) - epoch_us(started_at)) // 1000000 AS seconds,
           rows_read - rows_written - rows_rejected AS unaccounted
    FROM {DISTINCT_RUNS}
), loads AS (SELECT * FROM runs WHERE run_status = 'succeeded')
SELECT run_id, 'run_failed' AS alert, job_id, NULL::BIGINT AS observed
FROM runs WHERE run_status IN ('failed', 'killed')
UNION ALL SELECT run_id, 'slow_run', job_id, seconds FROM runs WHERE seconds > 1800
UNION ALL SELECT run_id, 'empty_load', job_id, 0 FROM loads WHERE rows_read = 0
UNION ALL SELECT run_id, 'many_rejects', job_id, rows_rejected
FROM loads WHERE 20 * rows_rejected > rows_read
UNION ALL SELECT run_id, 'count_mismatch', job_id, unaccounted FROM loads WHERE unaccounted <> 0
"""

FAILURE_STREAK_ALERTS = f"""
WITH runs AS (
    SELECT *, count(*) FILTER (run_status = 'succeeded') OVER in_order AS successes,
           lead(started_at) OVER in_order AS next_start
    FROM {DISTINCT_RUNS} WHERE run_status IN ('succeeded', 'failed')
    WINDOW in_order AS (PARTITION BY job_id ORDER BY started_at, run_id)
)
SELECT first(run_id ORDER BY started_at, run_id) AS first_run_id, job_id, count(*) AS failures,
       min(started_at) AS first_started_at, max(started_at) AS last_started_at,
       last(next_start ORDER BY started_at, run_id) AS recovered_at
FROM runs WHERE run_status = 'failed' GROUP BY job_id, successes HAVING failures >= 3
"""

VOLUME_ANOMALY_ALERTS = f"""
WITH loads AS (
    SELECT *, list(rows_read) OVER (
        PARTITION BY job_id ORDER BY started_at, run_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS earlier
    FROM {DISTINCT_RUNS} WHERE run_status = 'succeeded' AND rows_read IS NOT NULL
)
SELECT run_id, job_id, started_at, rows_read, list_sort(earlier)[4] AS usual_rows,
       CASE WHEN 2 * rows_read < usual_rows THEN 'drop'
            WHEN rows_read > 2 * usual_rows THEN 'surge' END AS alert
FROM loads WHERE len(earlier) = 7 AND alert IS NOT NULL
"""

STALE_JOB_ALERTS = """
WITH jobs AS (
    SELECT job_id, job_name, (
        SELECT max(finished_at) FROM job_runs r
        WHERE r.job_id = c.job_id AND run_status = 'succeeded'
    ) AS last_success_at
    FROM job_configs c
)
SELECT job_id, job_name, if(last_success_at IS NULL, 'never_loaded', 'stale') AS alert,
       last_success_at, (
           SELECT count(DISTINCT run_id) FROM job_runs r
           WHERE r.job_id = jobs.job_id AND coalesce(started_at > last_success_at, true)
       ) AS runs_since
FROM jobs
WHERE coalesce(last_success_at < (SELECT max(started_at) FROM job_runs) - INTERVAL 48 HOUR, true)
"""
