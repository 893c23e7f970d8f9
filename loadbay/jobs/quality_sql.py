"""DuckDB reference queries that define the expected results of the data quality jobs."""

from loadbay.jobs.tables_sql import (
    LATEST_TRIPS,
    VALIDATED_FEED,
    cells,
    csv_records,
    parse_as,
    typed_crashes,
)


def _is_unparseable(position: int, sql_type: str) -> str:
    return (
        f"f[{position}] IS NOT NULL AND {parse_as(f'f[{position}]', sql_type)} IS NULL"
    )


QUARANTINE_MALFORMED_CSV = f"""
WITH screened AS (
    SELECT *,
           CASE WHEN len(f) <> 11 THEN NULL
                WHEN {_is_unparseable(1, "BIGINT")} THEN 'case_no'
                WHEN {_is_unparseable(2, "DATE")} THEN 'crash_date'
                WHEN {_is_unparseable(6, "INTEGER")} THEN 'speed_limit'
                WHEN {_is_unparseable(7, "INTEGER")} THEN 'persons'
                WHEN {_is_unparseable(8, "DOUBLE")} THEN 'damage'
                WHEN {_is_unparseable(9, "BOOLEAN")} THEN 'hit_and_run'
                WHEN {_is_unparseable(10, "DATE")} THEN 'closed_on'
           END AS bad_field,
           CASE WHEN len(f) < 11 THEN 'too_few_fields' WHEN len(f) > 11 THEN 'too_many_fields'
                WHEN bad_field IS NOT NULL THEN 'bad_value' END AS reason
    FROM {csv_records("crash_lines")}
)
SELECT file_name, line_no, reason, bad_field, raw_line FROM screened WHERE reason IS NOT NULL
"""

QUARANTINE_MALFORMED_JSON = f"""
SELECT file_name, line_no, reason, bad_field, raw_line FROM {VALIDATED_FEED} WHERE reason IS NOT NULL
"""

QUARANTINE_REPLAY = f"""
{typed_crashes(damage_type="DOUBLE")}
WHERE len(f) = 11 AND ({_is_unparseable(6, "INTEGER")} OR {_is_unparseable(10, "DATE")})
  AND NOT ({_is_unparseable(1, "BIGINT")} OR {_is_unparseable(2, "DATE")} OR {_is_unparseable(7, "INTEGER")}
           OR {_is_unparseable(8, "DOUBLE")} OR {_is_unparseable(9, "BOOLEAN")})
"""

COPY_FINGERPRINTS = """
SELECT date_trunc('month', recorded_at)::DATE AS batch_month, count(*) AS source_rows,
       count(*) AS target_rows, true AS is_equal
FROM taxi_trips GROUP BY 1
"""

COMPLETENESS_BY_COLUMN = f"""
SELECT *, (total_rows - missing_rows) / total_rows AS filled_share
FROM (
    SELECT date_trunc('month', whole.recorded_at)::DATE AS batch_month, column_name,
           count(*) AS total_rows,
           count(*) FILTER (
               value IS NULL OR trim(value, ' ') = '' OR (kind = 'DOUBLE' AND value LIKE '%nan')
           ) AS missing_rows
    FROM ({cells("taxi_trips")}) GROUP BY ALL
)
"""

MISSING_MONTHS = """
WITH months AS (
    SELECT DISTINCT store_code, sku, date_trunc('month', price_month) AS present FROM price_history
), steps AS (
    SELECT *, lead(present) OVER (PARTITION BY store_code, sku ORDER BY present) AS later
    FROM months
)
SELECT store_code, sku, (present + INTERVAL 1 MONTH)::DATE AS gap_start,
       (later - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', present, later) - 1)::INTEGER AS months_missing
FROM steps WHERE months_missing > 0
"""

ACCURACY_FAILED_ROWS = rf"""
WITH checked AS (
    SELECT emp_id, list_filter([
        if(department IN ('driving', 'dispatch', 'workshop', 'finance', 'support'),
           NULL, 'department_set'),
        if(regexp_full_match(email, '[\w.-]+@[\w.-]+') AND email LIKE '%@%.%',
           NULL, 'email_pattern'),
        if({parse_as("permit_expiry", "DATE")} IS NOT NULL, NULL, 'permit_type'),
        if(regexp_full_match(postal_code, '\d\d\d\d\d'), NULL, 'postal_pattern'),
        if(salary BETWEEN 10000 AND 250000, NULL, 'salary_range')
    ], lambda name: name IS NOT NULL) AS broken
    FROM employees
)
SELECT emp_id, array_to_string(broken, ',') AS broken_rules, len(broken)::INTEGER AS broken_count
FROM checked WHERE len(broken) > 0
"""

VALIDATED_TRIP_LOAD = """
SELECT trip_id, revision, total_amount,
       CASE WHEN row_number() OVER (PARTITION BY trip_id, revision) > 1 THEN 'repeat'
            WHEN revision < max(revision) OVER (PARTITION BY trip_id) THEN 'superseded'
            WHEN driver_id IS NULL OR pickup_at IS NULL OR dropoff_at IS NULL
                 OR pickup_zone_id IS NULL OR total_amount IS NULL THEN 'incomplete'
            WHEN dropoff_at <= pickup_at OR total_amount NOT BETWEEN 0 AND 500 THEN 'inaccurate'
            WHEN driver_id NOT IN (SELECT emp_id FROM employees)
                 OR pickup_zone_id NOT IN (SELECT zone_id FROM taxi_zones) THEN 'orphan'
            ELSE 'loaded' END AS outcome
FROM taxi_trips
"""


def _rule_results_sql(table: str) -> str:
    """Build a subquery joining each applicable rule to its column values, with a ``fails`` flag."""
    return f"""(
        SELECT *, try_cast(value AS DOUBLE) AS number, value IS NULL OR coalesce(CASE rule_kind
            WHEN 'range' THEN isnan(number) OR number < low_bound OR number > high_bound
            WHEN 'set' THEN NOT coalesce(list_contains(allowed, value), false)
        END, false) AS fails
        FROM quality_rules
        JOIN ({cells(table)}) ON source_table = on_table AND column_name = on_column
        WHERE rule_kind = 'required' OR (rule_kind = 'set' AND kind = 'VARCHAR')
           OR (rule_kind = 'range' AND regexp_matches(kind, 'INT|DOUBLE|DECIMAL'))
    )"""


RULE_SCORECARD = " UNION ALL ".join(f"""
    SELECT rule_id, on_table, on_column, rule_kind, count(*) AS checked_rows,
           count(*) FILTER (fails) AS failed_rows,
           100 * failed_rows <= coalesce(any_value(max_fail_percent), 0) * checked_rows AS passed
    FROM {_rule_results_sql(table)} GROUP BY rule_id, on_table, on_column, rule_kind
    """ for table in ("taxi_trips", "employees", "price_history"))

QUALITY_GATE_ALERTS = f"""
WITH breaches AS (
    SELECT date_trunc('month', whole.recorded_at)::DATE AS batch_month, rule_id, severity,
           count(*) AS batch_rows, count(*) FILTER (fails) AS failed_rows
    FROM {_rule_results_sql("taxi_trips")} GROUP BY 1, 2, 3
    HAVING 100 * failed_rows > coalesce(any_value(max_fail_percent), 0) * batch_rows
)
SELECT *,
       bool_or(severity IS NOT DISTINCT FROM 'error') OVER (PARTITION BY batch_month) AS batch_held
FROM breaches
"""

DUPLICATE_KEYS = """
SELECT trip_id, count(*) AS row_count, count(DISTINCT taxi_trips) AS distinct_rows,
       if(distinct_rows = 1, 'repeat', 'conflict') AS finding,
       min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at
FROM taxi_trips GROUP BY trip_id HAVING row_count > 1
"""

ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{child}.{foreign_key}' AS child_column, {foreign_key} AS missing_id, count(*) AS child_rows
    FROM {child} WHERE {foreign_key} IS NOT NULL AND {foreign_key} NOT IN (SELECT {parent_key} FROM {parent})
    GROUP BY {foreign_key}
    """
    for child, foreign_key, parent, parent_key in (
        ("taxi_trips", "driver_id", "employees", "emp_id"),
        ("employees", "manager_id", "employees", "emp_id"),
        ("taxi_trips", "pickup_zone_id", "taxi_zones", "zone_id"),
        ("taxi_trips", "dropoff_zone_id", "taxi_zones", "zone_id"),
        ("job_runs", "job_id", "job_configs", "job_id"),
    )
)

PARENT_CHILD_COUNT_CHECK = f"""
WITH crashes AS (
    SELECT {parse_as("f[1]", "BIGINT")} AS case_no,
           {parse_as("f[7]", "INTEGER")} AS declared_persons
    FROM {csv_records("crash_lines")}
    QUALIFY row_number() OVER (PARTITION BY case_no ORDER BY file_name DESC, line_no DESC) = 1
), people AS (
    SELECT {parse_as("f[1]", "BIGINT")} AS case_no,
           count(DISTINCT {parse_as("f[2]", "INTEGER")}) AS n
    FROM {csv_records("person_lines")} GROUP BY 1
)
SELECT case_no, declared_persons, coalesce(n, 0) AS found_persons,
       CASE WHEN crashes.case_no IS NULL THEN 'no_crash'
            WHEN found_persons < declared_persons THEN 'too_few'
            WHEN found_persons > declared_persons THEN 'too_many' END AS finding
FROM crashes FULL JOIN people USING (case_no)
WHERE case_no IS NOT NULL AND finding IS NOT NULL
"""

DOCUMENT_TOTAL_CHECK = """
WITH summed AS (
    SELECT doc_id, total_due,
           list_transform(line_items, lambda i: i.quantity * i.unit_price::DECIMAL(28,2))
               AS amounts,
           if(list_count(amounts) = len(amounts), coalesce(list_sum(amounts), 0), NULL) AS total
    FROM receipt_docs
)
SELECT doc_id, if(total_due - total IS NULL, 'incomplete', 'mismatch') AS finding, total_due,
       total::DECIMAL(28,2) AS items_total, (total_due - total)::DECIMAL(28,2) AS difference
FROM summed WHERE total_due - total IS DISTINCT FROM 0
"""

FARE_OUTLIERS = f"""
WITH fares AS (
    SELECT trip_id, pickup_zone_id, fare_amount FROM {LATEST_TRIPS} WHERE fare_amount IS NOT NULL
), zones AS (
    SELECT pickup_zone_id,
           list(fare_amount ORDER BY fare_amount)[(count(*) + 3) // 4] AS lower_quartile,
           list(fare_amount ORDER BY fare_amount)[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM fares GROUP BY pickup_zone_id HAVING count(*) >= 20
)
SELECT * FROM fares JOIN zones USING (pickup_zone_id)
WHERE fare_amount < lower_quartile - 3 * (upper_quartile - lower_quartile)
   OR fare_amount > upper_quartile + 3 * (upper_quartile - lower_quartile)
"""

_TYPED_CRASH_FIELDS = (
    (1, "case_no", "BIGINT"),
    (2, "crash_date", "DATE"),
    (6, "speed_limit", "INTEGER"),
    (7, "persons", "INTEGER"),
    (8, "damage", "DOUBLE"),
    (9, "hit_and_run", "BOOLEAN"),
    (10, "closed_on", "DATE"),
)
_BAD_CRASH_VALUES = " UNION ALL ".join(
    f"SELECT file_name, line_no, 'bad_value', '{name}' FROM records WHERE {_is_unparseable(position, sql_type)}"
    for position, name, sql_type in _TYPED_CRASH_FIELDS
)

FORMAT_ERROR_REPORT = f"""
WITH records AS {csv_records("crash_lines")}, problems AS (
    SELECT file_name, line_no, if(len(f) < 11, 'too_few_fields', 'too_many_fields') AS problem,
           NULL::VARCHAR AS field_name
    FROM records WHERE len(f) <> 11
    UNION ALL {_BAD_CRASH_VALUES}
)
SELECT file_name, problem, field_name, count(*) AS record_count, min(line_no) AS first_line_no,
       (SELECT count(*) FROM records r WHERE r.file_name = problems.file_name) AS loaded_rows
FROM problems GROUP BY file_name, problem, field_name
"""

QUARANTINE_MULTILINE_RECORDS = """
SELECT doc_id, if(abs(n_chars) > 9999, 'quarantined', 'loaded') AS outcome, text, lang, source,
       n_chars
FROM documents
"""
