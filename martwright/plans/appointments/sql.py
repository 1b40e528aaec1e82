"""DuckDB reference queries over the appointment input tables. Tests compare the job outputs against these."""

from martwright.schemas import BIGINT, RAW_APPOINTMENT_SCHEMA, TIMESTAMP

RAW_COLUMNS = ", ".join(RAW_APPOINTMENT_SCHEMA.names)
_NUMERIC_COLUMNS = [
    field.name for field in RAW_APPOINTMENT_SCHEMA if field.dataType == BIGINT
]
_TIMESTAMP_COLUMNS = [
    field.name for field in RAW_APPOINTMENT_SCHEMA if field.dataType == TIMESTAMP
]


def _curated_sql(raw_sql: str, extra_columns: str = "") -> str:
    return f"""
    SELECT patientid AS patient_id, appointmentid AS appointment_id, gender, age,
           IF(age < 18, 'Children', IF(age < 31, 'Youth', IF(age < 60, 'Adults', 'Senior Citizens'))) AS age_group,
           scheduledday AS scheduled_date, appointmentday::DATE AS appointment_date,
           appointmentday::DATE - scheduledday::DATE AS waiting_days, neighbourhood AS neighborhood,
           IF(scholarship = 1, 'Yes', 'No') AS scholarship, IF(hipertension = 1, 'Yes', 'No') AS hypertension,
           IF(diabetes = 1, 'Yes', 'No') AS diabetes, IF(alcoholism = 1, 'Yes', 'No') AS alcoholism,
           IF(handcap >= 1, 'Yes', 'No') AS handicap, IF(sms_received = 1, 'Yes', 'No') AS sms_received,
           no_show AS no_show_status, IF(no_show = 'Yes', 'Missed', 'Visited') AS attendance_status {extra_columns}
    FROM ({raw_sql})
    """


def _change_images_sql(action: str, columns: str = RAW_COLUMNS) -> str:
    return f"SELECT {columns} FROM appointment_changes WHERE change_action = '{action}'"


def _net_inserts_sql(columns: str = RAW_COLUMNS) -> str:
    return f"SELECT {RAW_COLUMNS} FROM ({_change_images_sql('INSERT', columns)} EXCEPT ALL {_change_images_sql('DELETE', columns)})"


_RAW_WITH_INSERTS = f"FROM appointment_raw UNION ALL {_change_images_sql('INSERT')}"
_CURRENT_RAW = f"({_RAW_WITH_INSERTS}) EXCEPT ALL {_change_images_sql('DELETE')}"
_MONTH = "date_trunc('month', appointment_date)::DATE AS appointment_month"
_ATTENDANCE = (
    "count(*) AS appointments, count(*) FILTER (no_show_status = 'Yes') AS missed"
)
_MISS_RATE = (
    f"{_ATTENDANCE}, count(*) FILTER (no_show_status = 'Yes') / count(*) AS miss_rate"
)

# Curated tables and their changes

CURATED_SQL = _curated_sql("FROM appointment_raw")
CURATED_WITH_ALL_INSERTS_SQL = _curated_sql(_RAW_WITH_INSERTS)
CURATED_WITH_NET_INSERTS_SQL = _curated_sql(
    f"FROM appointment_raw UNION ALL {_net_inserts_sql(f'round_no, {RAW_COLUMNS}')}"
)
PENDING_INSERTS_SQL = f"SELECT *, 'INSERT' AS change_action FROM ({_net_inserts_sql()})"

CURATED_LATEST_SQL = _curated_sql(f"""
    FROM appointment_raw ANTI JOIN appointment_changes USING (appointmentid)
    UNION ALL {_change_images_sql("INSERT")} AND change_seq IN (
        SELECT max(change_seq) FROM appointment_changes WHERE appointmentid IS NOT NULL GROUP BY appointmentid
    )
""")

REFRESH_CHANGES_SQL = f"""
WITH earlier AS ({CURATED_SQL}), later AS ({_curated_sql(_CURRENT_RAW)})
SELECT *, 'INSERT' AS change_action FROM (FROM later EXCEPT ALL FROM earlier)
UNION ALL SELECT *, 'DELETE' FROM (FROM earlier EXCEPT ALL FROM later)
"""

TABLE_ROW_COUNTS_SQL = f"""
SELECT 'appointment_raw' AS table_name, count(*) AS row_count FROM ({_CURRENT_RAW})
UNION ALL SELECT 'appointment_final', count(*) FROM ({CURATED_WITH_NET_INSERTS_SQL})
"""

DRIFT_BY_MONTH_SQL = f"""
SELECT {_MONTH}, count(*) FILTER (appended) AS appended_rows, count(*) FILTER (NOT appended) AS refreshed_rows,
       count(*) FILTER (appended AND no_show_status = 'Yes') AS appended_missed,
       count(*) FILTER (NOT appended AND no_show_status = 'Yes') AS refreshed_missed
FROM (
    SELECT *, true AS appended FROM ({CURATED_WITH_NET_INSERTS_SQL})
    UNION ALL SELECT *, false FROM ({_curated_sql(_CURRENT_RAW)})
) GROUP BY ALL
"""

_CHANGED_COLUMNS = ", ".join(
    f"IF(previous.{name} IS DISTINCT FROM {name}, '{name}', NULL)"
    for name in RAW_APPOINTMENT_SCHEMA.names
)
UPDATE_AUDIT_SQL = f"""
SELECT change_seq, round_no, appointmentid AS appointment_id,
       list_filter([{_CHANGED_COLUMNS}], lambda changed: changed IS NOT NULL) AS changed_columns
FROM (
    SELECT *, lag(image) OVER (PARTITION BY appointmentid ORDER BY change_seq) AS previous
    FROM appointment_changes AS image WHERE appointmentid IS NOT NULL
)
WHERE change_action = 'INSERT' AND previous.change_action = 'DELETE' AND previous.round_no = round_no
"""

_FAILURE_CONDITIONS = {
    "null_id": "patientid IS NULL OR appointmentid IS NULL",
    "repeated_id": "appointmentid IN (SELECT appointmentid FROM appointment_raw GROUP BY 1 HAVING count(*) > 1)",
    "null_age": "age IS NULL",
    "impossible_age": "age < 0 OR age > 120",
    "null_date": "scheduledday IS NULL OR appointmentday IS NULL",
    "negative_wait": "appointmentday::DATE < scheduledday::DATE",
    "odd_flag": """coalesce(handcap, -1) < 0 OR 5 > len(
        list_filter([scholarship, hipertension, diabetes, alcoholism, sms_received], lambda flag: flag IN (0, 1)))""",
    "odd_gender": "gender IS NULL OR gender NOT IN ('F', 'M')",
    "odd_no_show": "no_show IS NULL OR no_show NOT IN ('Yes', 'No')",
}
QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) FILTER ({condition}) AS failing_rows, count(*) AS total_rows
    FROM appointment_raw"""
    for name, condition in _FAILURE_CONDITIONS.items()
)

# Dashboard metrics

ATTENDANCE_CUBE_SQL = f"""
SELECT grouping(age_group, gender, scholarship)::INTEGER AS totalled, age_group, gender, scholarship, {_MISS_RATE},
       count(DISTINCT patient_id) AS patients, avg(waiting_days) AS avg_waiting_days
FROM ({CURATED_SQL}) GROUP BY CUBE (age_group, gender, scholarship) HAVING count(*) > 0
"""

NEIGHBORHOOD_RANKING_SQL = f"""
SELECT *, rank() OVER (PARTITION BY appointment_month ORDER BY miss_rate DESC) AS miss_rank
FROM (SELECT {_MONTH}, neighborhood, {_MISS_RATE} FROM ({CURATED_SQL}) WHERE appointment_date IS NOT NULL GROUP BY ALL)
"""

WAIT_AND_SMS_SQL = f"""
SELECT CASE WHEN waiting_days > 30 THEN 'over_30' WHEN waiting_days > 7 THEN '8_to_30'
            WHEN waiting_days > 0 THEN '1_to_7'
            WHEN waiting_days = 0 THEN 'same_day' WHEN waiting_days < 0 THEN 'negative' ELSE 'unknown' END AS wait_band,
       sms_received, {_MISS_RATE}
FROM ({CURATED_SQL}) GROUP BY ALL
"""

CONDITION_RATES_SQL = f"""
SELECT factor, factor_value, age_group, {_MISS_RATE}
FROM ({CURATED_SQL})
UNPIVOT (factor_value FOR factor IN (scholarship, hypertension, diabetes, alcoholism, handicap, sms_received))
GROUP BY ALL
"""

DAILY_TREND_SQL = f"""
SELECT *, sum(appointments) OVER week::BIGINT AS appointments_7d, sum(missed) OVER week::BIGINT AS missed_7d,
       missed_7d / appointments_7d AS miss_rate_7d
FROM (SELECT appointment_date, {_ATTENDANCE} FROM ({CURATED_SQL}) WHERE appointment_date IS NOT NULL GROUP BY ALL)
WINDOW week AS (ORDER BY appointment_date RANGE INTERVAL 6 DAYS PRECEDING)
"""

WAITING_LIST_SQL = f"""
WITH bookings AS (
    SELECT neighbourhood, scheduledday::DATE AS opens, appointmentday::DATE AS closes
    FROM appointment_raw WHERE closes >= opens
),
days AS (SELECT DISTINCT neighbourhood AS neighborhood, unnest([opens, closes]) AS list_date FROM bookings)
SELECT neighborhood, list_date,
       count(*) FILTER (opens = list_date) AS opened, count(*) FILTER (closes = list_date) AS closed,
       count(*) FILTER (closes > list_date) AS waiting
FROM days JOIN bookings ON neighborhood IS NOT DISTINCT FROM neighbourhood AND list_date BETWEEN opens AND closes
GROUP BY ALL
"""

HOURLY_BOOKINGS_SQL = """
SELECT date_trunc('hour', scheduledday) AS hour_start, count(*) AS bookings,
       count(*) FILTER (appointmentday::DATE = scheduledday::DATE) AS same_day_bookings,
       max(appointmentday::DATE - scheduledday::DATE) AS max_waiting_days
FROM appointment_raw WHERE scheduledday IS NOT NULL GROUP BY ALL
"""

_SIGNED_ROWS = f"""
SELECT *, 1 AS weight FROM appointment_raw
UNION ALL SELECT {RAW_COLUMNS}, IF(change_action = 'INSERT', 1, -1) FROM appointment_changes
"""
MONTHLY_ATTENDANCE_SQL = f"""
SELECT *, missed / appointments AS miss_rate FROM (
    SELECT {_MONTH}, neighborhood, age_group, sum(weight)::BIGINT AS appointments,
           sum(IF(no_show_status = 'Yes', weight, 0))::BIGINT AS missed
    FROM ({_curated_sql(_SIGNED_ROWS, ", weight")}) GROUP BY ALL
) WHERE appointments > 0
"""

# Patients

ATTENDANCE_HISTORY_SQL = f"""
WITH days AS (
    SELECT patient_id, appointment_date, {_ATTENDANCE} FROM ({CURATED_SQL})
    WHERE patient_id IS NOT NULL AND appointment_date IS NOT NULL GROUP BY ALL
),
runs AS (
    SELECT *, count(*) FILTER (missed < appointments) OVER (PARTITION BY patient_id ORDER BY appointment_date) AS run
    FROM days
)
SELECT * EXCLUDE (run),
       coalesce(sum(appointments) OVER earlier, 0)::BIGINT AS earlier_appointments,
       coalesce(sum(missed) OVER earlier, 0)::BIGINT AS earlier_missed,
       appointment_date - max(appointment_date) OVER earlier AS days_since_previous,
       count(*) FILTER (missed = appointments)
           OVER (PARTITION BY patient_id, run ORDER BY appointment_date) AS missed_streak
FROM runs
WINDOW earlier AS (PARTITION BY patient_id ORDER BY appointment_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

REPEAT_MISS_ALERTS_SQL = """
SELECT patient_id, len(days) AS missed_days, days[3] AS alert_date, days[-1] AS last_missed_date
FROM (
    SELECT patientid AS patient_id, list_sort(list(DISTINCT appointmentday::DATE)) AS days FROM appointment_raw
    WHERE no_show = 'Yes' AND patientid IS NOT NULL AND appointmentday IS NOT NULL GROUP BY ALL
) WHERE len(days) >= 3
"""

IDENTITY_GROUPS_SQL = """
WITH RECURSIVE pairs AS (
    SELECT patientid, appointmentid FROM appointment_raw UNION SELECT patientid, appointmentid FROM appointment_changes
),
spokes AS (
    SELECT patientid, min(patientid) OVER (PARTITION BY appointmentid) AS hub FROM pairs WHERE appointmentid IS NOT NULL
),
links AS (SELECT patientid AS a, hub AS b FROM spokes UNION SELECT hub, patientid FROM spokes),
reached(patient_id, origin) AS (
    SELECT DISTINCT patientid, patientid FROM pairs WHERE patientid IS NOT NULL
    UNION SELECT b, origin FROM reached JOIN links ON patient_id = a WHERE origin < b
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT patient_id, min(origin) AS group_id FROM reached GROUP BY ALL)
"""

# Staged files

_FIELD_PATTERN = '("([^"]|"")*"|[^",][^,]*|)'
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?)?"
)
_UNQUOTED = """nullif(IF(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')"""
_INVALID_NUMBER = " OR ".join(
    rf"{name} IS NOT NULL AND (NOT regexp_full_match({name}, '[+-]?\d+') OR try_cast({name} AS BIGINT) IS NULL)"
    for name in _NUMERIC_COLUMNS
)
_INVALID_TIMESTAMP = " OR ".join(
    f"""{name} IS NOT NULL AND (
        NOT regexp_full_match({name}, '{_TIMESTAMP_PATTERN}') OR {name} LIKE '0000%' OR try_cast({name} AS TIMESTAMP) IS NULL)"""
    for name in _TIMESTAMP_COLUMNS
)
_CASTS = ", ".join(
    f"try_cast({name} AS {'BIGINT' if name in _NUMERIC_COLUMNS else 'TIMESTAMP'}) AS {name}"
    for name in _NUMERIC_COLUMNS + _TIMESTAMP_COLUMNS
)
_POSITIONAL_COLUMNS = ", ".join(
    f"fields[{position}] AS {name}"
    for position, name in enumerate(RAW_APPOINTMENT_SCHEMA.names, 1)
)

_VALIDATED_LINES_CTE = f"""
WITH data_lines AS (
    SELECT file_id, wave, line_no, line_text, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS place
    FROM stage_lines JOIN stage_files USING (file_id) QUALIFY place > 1 AND line_text != ''
),
split AS (
    SELECT *, list_transform(regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1), lambda field: {_UNQUOTED}) AS fields
    FROM data_lines
),
named AS (SELECT *, {_POSITIONAL_COLUMNS} FROM split),
checked AS (
    SELECT *, CASE WHEN NOT regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{13}}') THEN 'shape'
                   WHEN length(patientid) > 50 THEN 'length'
                   WHEN {_INVALID_NUMBER} THEN 'number'
                   WHEN {_INVALID_TIMESTAMP} THEN 'timestamp' END AS reason
    FROM named
),
typed AS (
    SELECT * REPLACE ({_CASTS}),
           count(reason) OVER (PARTITION BY file_id) = 0 AS sound_file,
           count(reason) OVER (PARTITION BY wave) = 0 AS sound_wave
    FROM checked
)"""


def _loaded_rows_sql(condition: str) -> str:
    return f"FROM ({_VALIDATED_LINES_CTE} SELECT {RAW_COLUMNS} FROM typed WHERE {condition})"


BAD_LINES_SQL = f"""{_VALIDATED_LINES_CTE}
SELECT file_id, line_no, reason, line_text FROM checked WHERE reason IS NOT NULL
"""

TEXT_FIELDS_SQL = f"""{_VALIDATED_LINES_CTE}
SELECT file_id, {RAW_COLUMNS} FROM checked WHERE reason IS DISTINCT FROM 'shape'
"""

VALID_WAVE_ROWS_SQL = _loaded_rows_sql("sound_wave")
VALID_FILE_ROWS_SQL = _loaded_rows_sql("sound_file")
RAW_WITH_VALID_LINES_SQL = (
    f"FROM appointment_raw UNION ALL {_loaded_rows_sql('reason IS NULL')}"
)
CURATED_WITH_VALID_FILES_SQL = _curated_sql(
    f"FROM appointment_raw UNION ALL {VALID_FILE_ROWS_SQL}"
)
CURATED_FIRST_WAVE_AND_INSERTS_SQL = _curated_sql(
    f"{_loaded_rows_sql('sound_wave AND wave = 1')} UNION ALL {_change_images_sql('INSERT')}"
)

ERRORS_BY_FILE_SQL = f"""{_VALIDATED_LINES_CTE}
SELECT file_id, file_name, reason, count(*) AS bad_lines, min(place) AS first_line
FROM checked JOIN stage_files USING (file_id) WHERE reason IS NOT NULL GROUP BY ALL
"""

DISTINCT_DELIVERED_ROWS_SQL = f"""{_VALIDATED_LINES_CTE}
SELECT {RAW_COLUMNS}, min(wave) AS first_wave FROM typed WHERE reason IS NULL GROUP BY ALL
"""

VALID_FILE_LINES_SQL = (
    f"{_VALIDATED_LINES_CTE} SELECT file_id, {RAW_COLUMNS} FROM typed WHERE sound_file"
)

FILE_STATES_BY_PHASE_SQL = f"""{_VALIDATED_LINES_CTE},
files AS (
    SELECT file_id, file_name, wave, count(line_no) AS lines, count(reason) AS bad
    FROM stage_files LEFT JOIN checked USING (file_id, wave) GROUP BY ALL
)
SELECT phase, file_id, file_name,
       CASE WHEN wave != 1 AND phase IN ('created', 'refreshed') THEN 'excluded'
            WHEN phase = IF(wave = 1, 'created', 'replaced') THEN 'pending'
            WHEN bad > 0 THEN 'failed' ELSE 'loaded' END AS state,
       IF(state = 'loaded', lines, 0) AS rows_loaded
FROM (SELECT unnest(['created', 'refreshed', 'replaced', 'caught_up']) AS phase, * FROM files)
"""

FILE_STATES_SQL = f"""{_VALIDATED_LINES_CTE},
files AS (
    SELECT file_id, file_name, wave = (SELECT max(wave) FROM stage_files) AS pending,
           count(line_no) AS lines, count(reason) AS bad
    FROM stage_files LEFT JOIN checked USING (file_id, wave) GROUP BY 1, 2, 3
)
SELECT file_id, file_name, IF(pending, 'pending', IF(bad > 0, 'failed', 'loaded')) AS state,
       IF(state = 'loaded', lines, 0) AS rows_loaded, IF(pending, NULL, bad) AS bad_lines
FROM files
"""

RESET_PHASE_COUNTS_SQL = f"""
SELECT 'before' AS phase, count(*) AS raw_rows, count(*) AS final_rows,
       (SELECT count(*) FROM stage_files) AS staged_files
FROM appointment_raw
UNION ALL
SELECT unnest(['reset', 'reloaded']), unnest([0, count(*)]), unnest([0, count(*)]),
       (SELECT greatest(count(*) - 1, 0) FROM stage_files)
FROM ({_loaded_rows_sql("sound_file AND file_id < (SELECT max(file_id) FROM stage_files)")})
"""

FILE_INVENTORY_SQL = """
SELECT file_id, file_name, coalesce(sum(strlen(line_text) + 1), 0)::BIGINT AS size_bytes, modified_at
FROM stage_files LEFT JOIN stage_lines USING (file_id) GROUP BY ALL
"""

DUPLICATE_FILES_SQL = """
SELECT file_id, file_name,
       first(file_id) OVER (PARTITION BY content ORDER BY wave, file_id) AS original_file_id, line_count
FROM (
    SELECT file_id, file_name, wave, list(line_text ORDER BY line_no) AS content, count(line_no) AS line_count
    FROM stage_files LEFT JOIN stage_lines USING (file_id) GROUP BY ALL
) QUALIFY file_id != original_file_id
"""
