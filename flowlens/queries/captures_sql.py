"""DuckDB SQL equivalents of the capture file queries."""

from flowlens.queries.inputs_sql import (
    IS_ATTEMPT,
    COLUMNS,
    FEATURE_LIST,
    ALL_FINITE,
    FEATURE_NAMES,
    FEATURE_ARRAY,
)
from flowlens.schema import FEATURES

_NUMBER_PATTERN = (
    r"'(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity|nan)'"
)
_REQUIRED_COLUMNS = str([*FEATURES, "label"])
_FEATURE_CASTS = ", ".join(
    f"try_cast(ltrim(cells[{position}], '+') AS DOUBLE) AS {name}"
    for position, name in enumerate(FEATURES, start=1)
)

_HEADERS = """headers AS (
    SELECT dataset, file_name, line_text AS header, string_split(line_text, ',') AS titles,
        [trim(regexp_replace(lower(title), '[^a-z0-9]+', '_', 'g'), '_') FOR title IN titles] AS names
    FROM csv_lines WHERE line_no = 1),
data_lines AS (
    SELECT *, string_split(line_text, ',') AS fields
    FROM csv_lines JOIN headers USING (dataset, file_name) WHERE line_no > 1)"""

PARSED = f"""{_HEADERS},
picked AS (
    SELECT *, [trim(fields[list_position(names, name)], ' ') FOR name IN {FEATURE_NAMES}] AS cells,
        fields[list_position(names, 'label')] AS label_field
    FROM data_lines),
checked AS (
    SELECT *, {FEATURE_NAMES}[list_position(
        [cell = '' OR regexp_full_match(cell, {_NUMBER_PATTERN}) FOR cell IN cells], false)] AS first_bad
    FROM picked),
parsed AS (
    SELECT line_id, dataset, file_name, line_no, first_bad,
        CASE WHEN NOT list_has_all(names, {_REQUIRED_COLUMNS}) THEN 'bad_header'
            WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN line_text = header THEN 'header_again'
            WHEN len(fields) <> len(names) THEN 'field_count'
            WHEN first_bad IS NOT NULL THEN 'not_a_number' END AS reason,
        {_FEATURE_CASTS}, if(trim(label_field, ' ') = '', NULL, label_field) AS label
    FROM checked)"""

_CLEAN = f"""{PARSED},
clean AS (
    SELECT DISTINCT dataset, {COLUMNS}, label,
        (dense_rank() OVER (PARTITION BY dataset ORDER BY label) - 1)::INT AS gt
    FROM parsed WHERE reason IS NULL AND {ALL_FINITE} AND NOT {IS_ATTEMPT})"""

READ_FLOW_FILES = f"""
WITH {PARSED} SELECT dataset, file_name, {COLUMNS}, label FROM parsed WHERE reason IS NULL"""

PREPARE_FLOW_FOLDERS = f"WITH {_CLEAN} SELECT * FROM clean"

QUARANTINE_BAD_LINES = f"""
WITH {PARSED}
SELECT line_id, dataset, file_name, line_no, reason,
    if(reason = 'not_a_number', first_bad, NULL) AS bad_column
FROM parsed WHERE reason IS NOT NULL"""

CHECK_FILE_HEADERS = f"""
WITH {_HEADERS},
sizes AS (SELECT dataset, file_name, max(line_no) - 1 AS n FROM csv_lines GROUP BY ALL)
SELECT dataset, file_name, n AS data_lines, len(titles)::INT AS header_fields,
    len([t FOR t IN titles IF t LIKE ' %' OR t LIKE '% '])::INT AS padded_fields,
    (len(names) - len(list_distinct(names)))::INT AS repeated_fields,
    len([c FOR c IN {_REQUIRED_COLUMNS} IF NOT list_contains(names, c)])::INT AS missing_columns,
    len(list_intersect(names, ['flow_id', 'src_ip', 'dst_ip', 'timestamp']))::INT
        AS identifier_columns,
    list_has_all(names, {_REQUIRED_COLUMNS}) AS usable,
    names = first(names) OVER (PARTITION BY dataset ORDER BY file_name) AS same_layout
FROM headers JOIN sizes USING (dataset, file_name)"""

INFER_COLUMN_TYPES = f"""
WITH {_HEADERS},
titles AS (
    SELECT dataset, file_name, generate_subscripts(titles, 1)::INT AS field_no,
        trim(unnest(titles), ' ') AS header_name
    FROM headers),
cells AS (
    SELECT dataset, file_name, generate_subscripts(fields, 1)::INT AS field_no,
        nullif(trim(unnest(fields), ' '), '') AS cell
    FROM data_lines WHERE line_text <> header AND len(fields) = len(titles)),
typed AS (SELECT *, if(regexp_full_match(cell, '[+-]?[0-9]+'), cell, NULL) AS digits FROM cells)
SELECT dataset, file_name, field_no, header_name, count(cell) AS n_values,
    count(*) FILTER (NOT regexp_full_match(cell, {_NUMBER_PATTERN})) AS n_text,
    CASE WHEN n_values = 0 OR n_text > 0 THEN 'string'
        WHEN count(try_cast(digits AS INT)) = n_values THEN 'int'
        WHEN count(try_cast(digits AS BIGINT)) = n_values THEN 'bigint'
        ELSE 'double' END AS inferred_type
FROM titles LEFT JOIN typed USING (dataset, file_name, field_no)
GROUP BY dataset, file_name, field_no, header_name"""

LABEL_DICTIONARIES = f"""
WITH {_CLEAN},
entries AS (
    SELECT dataset, label, gt, count(*) AS flows,
        CASE gt WHEN 0 THEN 'BENIGN' WHEN 7 THEN 'FTP-Patator' WHEN 10 THEN 'PortScan'
            WHEN 11 THEN 'SSH-Patator' END AS intended_label
    FROM clean GROUP BY dataset, label, gt)
SELECT dataset, label, gt, flows, flows / sum(flows) OVER (PARTITION BY dataset) AS flow_share,
    intended_label, coalesce(intended_label <> label, false) AS shifted,
    count(*) OVER (PARTITION BY label, gt) = (SELECT count(DISTINCT dataset) FROM entries)
        AS same_everywhere
FROM entries"""

DATASET_FEATURE_SHIFT = f"""
WITH {_CLEAN}, {FEATURE_LIST},
cells AS (
    SELECT dataset = 'original' AS a, dataset = 'corrected' AS b,
        unnest({FEATURE_NAMES}) AS feature, unnest({FEATURE_ARRAY}) AS v
    FROM clean),
gaps AS (
    SELECT *, sum(a::INT) OVER up / nullif(sum(a::INT) OVER whole, 0)
        - sum(b::INT) OVER up / nullif(sum(b::INT) OVER whole, 0) AS gap
    FROM cells WINDOW whole AS (PARTITION BY feature), up AS (PARTITION BY feature ORDER BY v))
SELECT feature, count(*) FILTER (a) AS n_original, count(*) FILTER (b) AS n_corrected,
    avg(v) FILTER (a) AS mean_original, avg(v) FILTER (b) AS mean_corrected,
    max(abs(gap)) AS ks_distance
FROM feature_list LEFT JOIN gaps USING (feature) GROUP BY feature"""
