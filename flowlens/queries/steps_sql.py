"""DuckDB reference queries for the individual pipeline steps."""

from flowlens.queries.evaluation_sql import BENIGN_CURVE
from flowlens.queries.inputs_sql import (
    IS_ATTEMPT,
    COLUMNS,
    ALL_FINITE,
    PREPARED,
    RANDOM_SIDE,
)
from flowlens.schema import FEATURES

_WITHOUT_INFINITIES = ", ".join(
    f"if(isinf({f}::DOUBLE), NULL, {f}) AS {f}" for f in FEATURES
)
_HELDOUT_ROWS = " UNION ALL ".join(
    f"SELECT * FROM prepared WHERE gt = {gt}" for gt in (7, 10, 11)
)

DROP_IDENTIFIERS = (
    "SELECT * EXCLUDE (flow_id, src_ip, dst_ip, flow_time) FROM raw_flows"
)

NULL_INFINITIES = f"SELECT * REPLACE ({_WITHOUT_INFINITIES}) FROM raw_flows"

DROP_INCOMPLETE_ROWS = (
    f"SELECT * FROM raw_flows WHERE {ALL_FINITE} AND label IS NOT NULL"
)

EXCLUDE_LABELS = f"SELECT * FROM raw_flows WHERE {IS_ATTEMPT} IS NOT TRUE"

DEDUPLICATE = (
    f"SELECT min(row_id) AS row_id, {COLUMNS}, label FROM raw_flows GROUP BY ALL"
)

CLEAN_FLOWS = f"WITH {PREPARED} SELECT * EXCLUDE (gt) FROM prepared"

LABEL_DICTIONARY = f"WITH {PREPARED} SELECT DISTINCT label, gt FROM prepared"

SELECT_FEATURES = "SELECT * EXCLUDE (test_dir, gt) FROM test_rows"

GATHER_CLASSES = f"WITH {PREPARED} {_HELDOUT_ROWS}"

REMAINING_ROWS = f"WITH {PREPARED} SELECT * FROM prepared EXCEPT ALL ({_HELDOUT_ROWS})"

CLASS_COUNTS = f"""
WITH {PREPARED},
sided AS (SELECT row_id, gt, {RANDOM_SIDE} AS side FROM prepared),
sets AS (
    SELECT side, count(*) AS set_rows, bool_and(gt IN (7, 10, 11)) AS only_held_out
    FROM sided GROUP BY 1),
wanted AS (SELECT *, unnest([7, 10, 11]) AS gt FROM sets)
SELECT side, gt, count(row_id) AS class_rows, set_rows, class_rows / set_rows AS class_share,
    only_held_out
FROM wanted LEFT JOIN sided USING (side, gt) GROUP BY side, gt, set_rows, only_held_out"""

HEAD_ROWS = f"WITH {PREPARED} SELECT * FROM prepared ORDER BY row_id LIMIT 25"

FIRST_OF_CLASS = """
SELECT min(row_id) AS row_id, run_id, gt, arg_min(prediction, row_id) AS prediction
FROM scored_rows WHERE gt IS NOT NULL GROUP BY run_id, gt"""

FIRST_CORRECT = """
SELECT min(row_id) AS row_id, run_id, gt, prediction
FROM scored_rows WHERE prediction = gt GROUP BY run_id, gt, prediction"""

AREA_UNDER_PR = f"WITH {BENIGN_CURVE} SELECT run_id, sum(area) AS pr_area FROM curve GROUP BY run_id"
