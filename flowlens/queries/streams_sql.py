"""DuckDB reference queries for the streaming jobs' final output, regardless of arrival order or batching."""

from flowlens.queries.captures_sql import PARSED
from flowlens.queries.inputs_sql import (
    IS_ATTEMPT,
    CLASS_TOTALS,
    COLUMNS,
    ALL_FINITE,
    LIVE_INPUTS,
    LOGGED,
    SCORED,
    USABLE,
)

STREAM_INGEST_FILES = f"""
WITH {PARSED},
fates AS (
    SELECT dataset, file_name,
        CASE WHEN reason IS NOT NULL THEN 'quarantined'
            WHEN label IS NULL OR NOT {ALL_FINITE} THEN 'incomplete'
            WHEN {IS_ATTEMPT} THEN 'attempted' ELSE 'stored' END AS fate
    FROM parsed)
SELECT dataset, file_name, count(fate) AS data_lines,
    count(*) FILTER (fate = 'quarantined') AS quarantined,
    count(*) FILTER (fate = 'incomplete') AS incomplete,
    count(*) FILTER (fate = 'attempted') AS attempted, count(*) FILTER (fate = 'stored') AS stored
FROM headers LEFT JOIN fates USING (dataset, file_name) GROUP BY dataset, file_name"""

STREAM_CLEAN_FLOWS = f"WITH {USABLE} SELECT DISTINCT {COLUMNS}, label FROM usable"

STREAM_SCORE_FLOWS = f"""
WITH RECURSIVE {LIVE_INPUTS}, {SCORED}
SELECT row_id, src_ip, dst_ip, flow_time, predicted_label, confidence
FROM scored WHERE prediction > 0"""

STREAM_ALERT_WINDOWS = f"""
WITH RECURSIVE {LIVE_INPUTS}, {SCORED}
SELECT time_bucket(INTERVAL 15 MINUTE, flow_time) AS window_start, src_ip, count(*) AS flows,
    count(*) FILTER (prediction > 0) AS alerts,
    max(confidence) FILTER (prediction > 0) AS max_confidence
FROM scored WHERE src_ip IS NOT NULL AND flow_time IS NOT NULL GROUP BY 1, 2 HAVING alerts > 0"""

STREAM_RUN_METRICS = f"""
WITH {LOGGED}, {CLASS_TOTALS},
errors AS (
    SELECT run_id, count(*) FILTER (gt = 0 AND prediction > 0) AS false_alarms,
        count(*) FILTER (gt > 0 AND prediction = 0) AS missed
    FROM logged GROUP BY run_id)
SELECT * FROM run_totals JOIN errors USING (run_id)"""
