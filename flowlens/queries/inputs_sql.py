"""Common table expressions shared by the DuckDB reference queries."""

from flowlens.queries.inputs import SERVING_MODEL
from flowlens.schema import ATTEMPT_LABELS, FEATURES

COLUMNS = ", ".join(FEATURES)
FEATURE_NAMES = str(list(FEATURES))
FEATURE_ARRAY = f"[{COLUMNS}]::DOUBLE[]"
ALL_FINITE = (
    f"coalesce({' AND '.join(f'isfinite({name}::DOUBLE)' for name in FEATURES)}, false)"
)
IS_ATTEMPT = (
    "(" + " OR ".join(f"contains(label, '{label}')" for label in ATTEMPT_LABELS) + ")"
)
RANDOM_SIDE = (
    "CASE WHEN ('0x' || left(md5('42:' || row_id), 8))::BIGINT < 0.75 * 4294967296"
    " THEN 'train' ELSE 'test' END"
)

FEATURE_LIST = f"feature_list AS (SELECT unnest({FEATURE_NAMES}) AS feature)"

USABLE = f"usable AS (SELECT * FROM raw_flows WHERE {ALL_FINITE} AND NOT {IS_ATTEMPT})"

PREPARED = f"""{USABLE},
prepared AS (
    SELECT min(row_id) AS row_id, {COLUMNS}, label,
        (dense_rank() OVER (ORDER BY label) - 1)::INT AS gt
    FROM usable GROUP BY {COLUMNS}, label)"""

# Nodes on each tree's root-to-leaf decision path, for each row of inputs(model_name, row_id, x).
TREE_TRAVERSAL = f"""nodes AS (
    SELECT n.*, list_position({FEATURE_NAMES}, feature_names[feature_no + 1]) AS slot,
        list_sum(class_counts) AS cover
    FROM forest_nodes n JOIN saved_models USING (model_name)),
walk AS (
    SELECT model_name, row_id, tree_no, 0 AS node_no, 0 AS depth
    FROM inputs JOIN nodes USING (model_name) WHERE node_no = 0
    UNION ALL
    SELECT model_name, row_id, tree_no, if(x[slot] <= threshold, left_no, right_no), depth + 1
    FROM walk JOIN nodes USING (model_name, tree_no, node_no) JOIN inputs USING (model_name, row_id)
    WHERE left_no <> -1),
shares AS (
    SELECT * FROM (
        SELECT model_name, tree_no, node_no, left_no = -1 AS leaf,
            (generate_subscripts(class_counts, 1) - 1)::INT AS class_id,
            unnest(class_counts) / cover AS share
        FROM nodes)
    WHERE share > 0)"""

SCORED = f"""{TREE_TRAVERSAL},
votes AS (
    SELECT model_name, row_id, class_id, sum(share) AS vote
    FROM walk JOIN shares USING (model_name, tree_no, node_no) WHERE leaf GROUP BY ALL),
tied AS (
    SELECT model_name, row_id, class_id, vote / num_trees AS p,
        class_labels[class_id + 1] AS class_label
    FROM votes JOIN saved_models USING (model_name)
    QUALIFY p >= max(p) OVER (PARTITION BY model_name, row_id) - 1e-9),
scored AS (
    SELECT * FROM inputs JOIN (
        SELECT model_name, row_id, min(class_id) AS prediction, arg_min(p, class_id) AS confidence,
            arg_min(class_label, class_id) AS predicted_label
        FROM tied GROUP BY ALL) USING (model_name, row_id))"""

SAVED_INPUTS = f"""inputs AS (
    SELECT model_name, split_mode, row_id, gt, {FEATURE_ARRAY} AS x
    FROM saved_models JOIN test_rows ON test_dir = 'test_data-' || right(model_name, 15))"""

LIVE_INPUTS = f"""inputs AS (
    SELECT '{SERVING_MODEL}' AS model_name, row_id, src_ip, dst_ip, dst_port, flow_time, label,
        {FEATURE_ARRAY} AS x
    FROM raw_flows WHERE {ALL_FINITE})"""

LOGGED = "logged AS (SELECT DISTINCT * FROM scored_rows WHERE gt IS NOT NULL)"

# Counts per run and true class, plus per-run metrics, from logged(run_id, gt, prediction).
CLASS_TOTALS = """class_totals AS (
    SELECT run_id, gt, n, tp, coalesce(p, 0) AS p
    FROM (SELECT run_id, gt, count(*) AS n, count(*) FILTER (prediction = gt) AS tp
          FROM logged GROUP BY ALL)
    LEFT JOIN (SELECT run_id, prediction::INT AS gt, count(*) AS p FROM logged GROUP BY 1, 2)
    USING (run_id, gt)),
run_totals AS (
    SELECT run_id, sum(n)::BIGINT AS n_rows, sum(tp) / sum(n) AS accuracy,
        sum(n * 2 * tp / (n + p)) / sum(n) AS f1
    FROM class_totals GROUP BY run_id)"""
