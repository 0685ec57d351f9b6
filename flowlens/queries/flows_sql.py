"""DuckDB reference queries for the raw flow table analyses."""

from flowlens.queries.inputs_sql import (
    IS_ATTEMPT,
    COLUMNS,
    FEATURE_LIST,
    ALL_FINITE,
    FEATURE_NAMES,
    PREPARED,
    RANDOM_SIDE,
    USABLE,
    FEATURE_ARRAY,
)

_FEATURE_VALUES = f"""{PREPARED},
cells AS (SELECT row_id, label, unnest({FEATURE_NAMES}) AS feature, unnest({FEATURE_ARRAY}) AS v FROM prepared)"""

PREPARE_FLOWS = f"WITH {PREPARED} SELECT * FROM prepared"

MERGE_DAILY_FLOWS = f"""
WITH {USABLE}
SELECT min(row_id) AS row_id, label, (dense_rank() OVER (ORDER BY label) - 1)::INT AS gt,
    count(*) AS copies, min(flow_time)::DATE AS first_day, max(flow_time)::DATE AS last_day
FROM usable GROUP BY {COLUMNS}, label"""

CLEANING_FUNNEL = f"""
WITH {PREPARED},
fates AS (
    SELECT label,
        CASE WHEN label IS NULL OR NOT {ALL_FINITE} THEN 'incomplete'
            WHEN {IS_ATTEMPT} THEN 'attempted'
            WHEN row_id > min(row_id) OVER (PARTITION BY {COLUMNS}, label) THEN 'duplicate'
            ELSE 'kept' END AS fate
    FROM raw_flows)
SELECT label, count(*) AS raw_rows, count(*) FILTER (fate = 'incomplete') AS incomplete,
    count(*) FILTER (fate = 'attempted') AS attempted,
    count(*) FILTER (fate = 'duplicate') AS duplicates, count(*) FILTER (fate = 'kept') AS kept, gt,
    gt IS NOT NULL AND label ILIKE '%attempted%' AS surviving_attempt
FROM fates LEFT JOIN (SELECT DISTINCT label, gt FROM prepared) USING (label) GROUP BY label, gt"""

BAD_VALUE_PROFILE = f"""
WITH {FEATURE_LIST},
cells AS (SELECT row_id, unnest({FEATURE_NAMES}) AS feature, unnest({FEATURE_ARRAY}) AS v FROM raw_flows),
marked AS (
    SELECT *, isfinite(v) IS NOT TRUE AS bad, sum(bad::INT) OVER (PARTITION BY row_id) AS bad_in_row
    FROM cells)
SELECT feature, count(row_id) FILTER (v IS NULL) AS "nulls", count(*) FILTER (isnan(v)) AS nans,
    count(*) FILTER (isinf(v) AND v > 0) AS plus_infinite,
    count(*) FILTER (isinf(v) AND v < 0) AS minus_infinite,
    count(*) FILTER (NOT bad) AS finite, count(*) FILTER (NOT bad AND v < 0) AS negative,
    count(*) FILTER (bad AND bad_in_row = 1) AS sole_cause
FROM feature_list LEFT JOIN marked USING (feature) GROUP BY feature"""

DUPLICATE_FLOW_GROUPS = f"""
WITH {USABLE}
SELECT min(row_id) AS row_id, label, count(*) AS copies, count(DISTINCT flow_id) AS flow_ids,
    count(DISTINCT src_ip) AS sources, min(flow_time) AS first_time, max(flow_time) AS last_time
FROM usable GROUP BY {COLUMNS}, label HAVING count(*) > 1"""

CONFLICTING_LABELS = f"""
WITH {USABLE}
SELECT min(row_id) AS row_id, label, min(min(row_id)) OVER alike AS group_row_id,
    (count(*) OVER alike)::INT AS n_labels, count(*) AS copies
FROM usable GROUP BY {COLUMNS}, label
WINDOW alike AS (PARTITION BY {COLUMNS}) QUALIFY n_labels > 1"""

IDENTIFIER_LABEL_LEAKAGE = f"""
WITH {USABLE},
cells AS (
    SELECT label,
        unnest(['flow_id', 'src_ip', 'dst_ip', 'flow_hour', 'src_port', 'dst_port']) AS column_name,
        unnest([flow_id, src_ip, dst_ip, date_trunc('hour', flow_time)::TEXT,
            src_port::TEXT, dst_port::TEXT]) AS v
    FROM usable),
joint AS (
    SELECT column_name, v, count(*) AS n,
        sum(count(*)) OVER (PARTITION BY column_name) AS total,
        sum(count(*)) OVER (PARTITION BY column_name, v) AS with_value,
        sum(count(*)) OVER (PARTITION BY column_name, label) AS with_label
    FROM cells GROUP BY column_name, v, label),
per_value AS (
    SELECT column_name, count(*) AS labels, max(n / total) AS best, max(with_label / total) AS base,
        sum(n / total * log2(n * total / (with_value * with_label))) AS bits
    FROM joint GROUP BY column_name, v)
SELECT column_name, count(*) AS n_values, count(*) FILTER (labels = 1) AS pure_values,
    sum(best) AS lookup_accuracy, max(base) AS baseline_accuracy,
    round(sum(bits), 9) AS information_bits
FROM per_value GROUP BY column_name"""

RANDOM_SPLIT = f"WITH {PREPARED} SELECT row_id, gt, {RANDOM_SIDE} AS side FROM prepared"

SPLIT_OVERLAP = f"""
WITH {PREPARED},
sided AS (SELECT * REPLACE (0 AS src_port), {RANDOM_SIDE} AS side FROM prepared),
marked AS (SELECT *, bool_or(side = 'train') OVER (PARTITION BY {COLUMNS}, label) AS seen FROM sided)
SELECT label, count(*) FILTER (side = 'train') AS n_train, count(*) FILTER (side = 'test') AS n_test,
    count(*) FILTER (side = 'test' AND seen) AS twins, twins / nullif(n_test, 0) AS twin_share
FROM marked GROUP BY label"""

HOLDOUT_SPLIT = f"""
WITH {PREPARED}
SELECT row_id, label, gt, if(gt IN (7, 10, 11), 'test', 'train') AS side FROM prepared"""

EXPORT_TEST_SET = (
    f"WITH {PREPARED} SELECT {COLUMNS}, gt FROM prepared WHERE gt IN (7, 10, 11)"
)

WORKING_SAMPLE = f"""
WITH {PREPARED}
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS sample_no, {COLUMNS}, gt
FROM prepared ORDER BY row_id LIMIT 100000"""

FEATURE_STATS_BY_CLASS = f"""
WITH {_FEATURE_VALUES}
SELECT label, feature, count(*) AS flows, min(v) AS min_value, max(v) AS max_value,
    avg(v) AS mean_value, stddev_samp(v) AS std_value,
    list(v ORDER BY v)[(count(*) + 1) // 2] AS median_value
FROM cells GROUP BY label, feature"""

FEATURE_CORRELATIONS = f"""
WITH {_FEATURE_VALUES}, {FEATURE_LIST},
pairs AS (SELECT feature AS feature_a, unnest({FEATURE_NAMES}) AS feature_b FROM feature_list),
found AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.v, b.v) AS correlation
    FROM cells a JOIN cells b USING (row_id) WHERE a.feature < b.feature
    GROUP BY 1, 2 HAVING min(a.v) < max(a.v) AND min(b.v) < max(b.v))
SELECT * FROM pairs LEFT JOIN found USING (feature_a, feature_b) WHERE feature_a < feature_b"""
