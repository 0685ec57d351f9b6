"""DuckDB SQL equivalents of the queries on newly captured flows."""

from flowlens.queries.inputs import SERVING_MODEL
from flowlens.queries.inputs_sql import (
    IS_ATTEMPT,
    LIVE_INPUTS,
    SCORED,
    USABLE,
    FEATURE_ARRAY,
    TREE_TRAVERSAL,
)
from flowlens.schema import ATTEMPTED_ATTACKS

SCORE_NEW_FLOWS = f"""
WITH RECURSIVE {LIVE_INPUTS}, {SCORED},
ballots AS (
    SELECT row_id, num_trees, generate_subscripts(class_labels, 1) - 1 AS class_id
    FROM inputs JOIN saved_models USING (model_name)),
lists AS (
    SELECT row_id, list(coalesce(vote, 0) ORDER BY class_id) AS raw_prediction,
        list(coalesce(vote, 0) / num_trees ORDER BY class_id) AS probability
    FROM ballots LEFT JOIN votes USING (row_id, class_id) GROUP BY row_id)
SELECT row_id, raw_prediction, probability, prediction, predicted_label
FROM raw_flows LEFT JOIN lists USING (row_id) LEFT JOIN scored USING (row_id)"""

SAVED_MODELS_BY_DAY = f"""
WITH RECURSIVE {USABLE},
inputs AS (
    SELECT unnest((SELECT list(model_name) FROM saved_models)) AS model_name, row_id, label,
        flow_time::DATE AS flow_day, {FEATURE_ARRAY} AS x
    FROM usable),
{SCORED}
SELECT model_name, flow_day, count(*) AS flows, count(*) FILTER (label = predicted_label) AS correct,
    count(*) FILTER (label <> 'BENIGN') AS attacks,
    count(*) FILTER (label <> 'BENIGN' AND prediction = 0) AS missed,
    count(*) FILTER (label = 'BENIGN' AND prediction > 0) AS false_alarms
FROM scored GROUP BY ALL"""

LEAF_TRAFFIC = f"""
WITH RECURSIVE {LIVE_INPUTS}, {TREE_TRAVERSAL},
leaves AS (
    SELECT tree_no, node_no, cover / sum(cover) OVER (PARTITION BY tree_no) AS training_share
    FROM nodes WHERE model_name = '{SERVING_MODEL}' AND left_no = -1),
counted AS (
    SELECT tree_no, node_no, count(row_id) AS flows, training_share
    FROM leaves LEFT JOIN walk USING (tree_no, node_no) GROUP BY ALL),
shared AS (SELECT *, flows / nullif((SELECT count(*) FROM inputs), 0) AS flow_share FROM counted)
SELECT tree_no, node_no, flows, flow_share, training_share, flow_share / training_share AS lift
FROM shared"""

ALERT_EPISODES = f"""
WITH RECURSIVE {LIVE_INPUTS}, {SCORED},
alerts AS (
    SELECT *, epoch_us(flow_time) - lag(epoch_us(flow_time)) OVER (
        PARTITION BY src_ip ORDER BY flow_time) > 600000000 AS after_silence
    FROM scored WHERE prediction > 0 AND src_ip IS NOT NULL AND flow_time IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY src_ip ORDER BY flow_time) AS episode
    FROM alerts),
polled AS (SELECT *, count(*) OVER (PARTITION BY src_ip, episode, prediction) AS alike FROM numbered)
SELECT src_ip, min(flow_time) AS started_at, max(flow_time) AS ended_at, count(*) AS alerts,
    count(DISTINCT dst_ip) AS targets, count(DISTINCT dst_port) AS ports,
    first(predicted_label ORDER BY alike DESC, prediction) AS main_label
FROM polled GROUP BY src_ip, episode"""

DETECTION_DELAYS = f"""
WITH RECURSIVE {LIVE_INPUTS}, {SCORED}
SELECT src_ip, label, flow_time::DATE AS flow_day, count(*) AS flows,
    count(*) FILTER (prediction > 0) AS alerts, min(flow_time) AS started_at,
    min(flow_time) FILTER (prediction > 0) AS first_alert_at,
    (epoch_us(first_alert_at) - epoch_us(started_at)) / 1e6 AS delay_seconds
FROM scored WHERE src_ip IS NOT NULL AND flow_time IS NOT NULL AND label <> 'BENIGN' AND NOT {IS_ATTEMPT}
GROUP BY 1, 2, 3"""

ATTEMPTED_ATTACK_ALERTS = f"""
WITH RECURSIVE {LIVE_INPUTS}, {SCORED},
attacks AS (SELECT unnest({list(ATTEMPTED_ATTACKS)}) AS attack)
SELECT attack, count(row_id) AS flows, count(*) FILTER (prediction > 0) AS alerts,
    count(*) FILTER (predicted_label = attack) AS named_right, alerts / nullif(flows, 0) AS alert_share
FROM attacks LEFT JOIN scored ON contains(label, attack || ' - Attempted') GROUP BY attack"""
