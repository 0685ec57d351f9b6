"""DuckDB SQL equivalents of the evaluation queries over logged predictions."""

from flowlens.queries.inputs_sql import CLASS_TOTALS, LOGGED


def _build_curve_sql(benign_score_expr: str) -> str:
    return f"""points AS (
    SELECT run_id, {benign_score_expr} AS score, count(*) AS n, count(*) FILTER (gt > 0) AS attacks
    FROM logged GROUP BY 1, 2),
swept AS (
    SELECT run_id, score, row_number() OVER up AS point_no, (sum(n) OVER up)::BIGINT AS flagged,
        (sum(attacks) OVER up)::BIGINT AS caught, sum(attacks) OVER whole AS all_attacks,
        sum(n - attacks) OVER whole AS all_benign, caught / flagged AS alert_precision,
        if(all_attacks = 0, 0, caught / all_attacks) AS alert_recall
    FROM points WINDOW whole AS (PARTITION BY run_id), up AS (PARTITION BY run_id ORDER BY score)),
curve AS (
    SELECT *, (alert_recall - lag(alert_recall, 1, 0) OVER earlier)
        * (alert_precision + lag(alert_precision, 1, alert_precision) OVER earlier) / 2 AS area
    FROM swept WINDOW earlier AS (PARTITION BY run_id ORDER BY score))"""


BENIGN_CURVE = f"{LOGGED}, {_build_curve_sql('probability[1]')}"

METRIC_REPORT = f"""
WITH {LOGGED}, {CLASS_TOTALS}, {_build_curve_sql("-prediction")}
SELECT run_id, coalesce(n_rows, 0) AS n_rows, accuracy, f1, if(p = 0, 0, tp / p) AS precision_0,
    tp / n AS recall_0, pr_area
FROM scoring_runs LEFT JOIN run_totals USING (run_id)
LEFT JOIN (SELECT * FROM class_totals WHERE gt = 0) USING (run_id)
LEFT JOIN (SELECT run_id, sum(area) AS pr_area FROM curve GROUP BY run_id) USING (run_id)"""

HELDOUT_CLASS_REPORT = f"""
WITH logged AS (SELECT DISTINCT * FROM scored_rows WHERE gt IN (7, 10, 11)), {CLASS_TOTALS},
detected AS (SELECT run_id, avg((prediction > 0)::INT) AS detected_share FROM logged GROUP BY run_id)
SELECT run_id, split_mode, coalesce(n_rows, 0) AS n_rows, accuracy, f1, detected_share
FROM scoring_runs LEFT JOIN run_totals USING (run_id) LEFT JOIN detected USING (run_id)"""

PER_CLASS_METRICS = f"""
WITH {LOGGED}, {CLASS_TOTALS}
SELECT run_id, gt, n AS n_true, p AS n_predicted, tp AS n_correct,
    if(p = 0, 0, tp / p) AS class_precision, tp / n AS class_recall, 2 * tp / (n + p) AS class_f1
FROM class_totals"""

CONFUSION_TABLE = f"""
WITH {LOGGED},
cells AS (
    SELECT run_id, gt, prediction::INT AS prediction, count(*) AS n_rows FROM logged GROUP BY 1, 2, 3)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY run_id, gt) AS share_of_true,
    n_rows / sum(n_rows) OVER (PARTITION BY run_id, prediction) AS share_of_predicted
FROM cells"""

BEST_GRID_POINT = f"""
WITH {LOGGED}, {CLASS_TOTALS}
SELECT run_id, experiment, max_depth, num_trees, n_rows, f1,
    (row_number() OVER (
        PARTITION BY experiment ORDER BY round(f1, 9) DESC, max_depth, num_trees, run_id
    ))::INT AS grid_rank,
    grid_rank = 1 AS chosen
FROM scoring_runs JOIN run_totals USING (run_id) WHERE run_stage = 'validation'"""

COMPARE_RUNS = f"""
WITH {LOGGED},
verdicts AS (SELECT *, prediction = gt AS ok FROM logged JOIN scoring_runs USING (run_id))
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS shared_rows,
    count(*) FILTER (a.ok AND b.ok) AS both_right,
    count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
    count(*) FILTER (b.ok AND NOT a.ok) AS only_b_right,
    count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong,
    count(*) FILTER (a.prediction = b.prediction) AS same_prediction,
    (only_a_right - only_b_right) ** 2 / nullif(only_a_right + only_b_right, 0) AS mcnemar
FROM verdicts a JOIN verdicts b USING (experiment, row_id) WHERE a.run_id < b.run_id GROUP BY 1, 2"""

ATTACK_PR_CURVE = f"""
WITH {BENIGN_CURVE}
SELECT run_id, point_no, score AS benign_probability, flagged, caught, alert_precision,
    alert_recall, sum(area) OVER (PARTITION BY run_id ORDER BY score) AS area_so_far
FROM curve"""

ALERT_THRESHOLDS = f"""
WITH {BENIGN_CURVE},
budgets AS (
    SELECT run_id, all_attacks, unnest([1, 10, 50]) AS budget_per_mille FROM curve WHERE point_no = 1)
SELECT b.run_id, budget_per_mille, score AS threshold,
    coalesce(flagged - c.caught, 0) AS false_alarms, coalesce(c.caught, 0) AS caught,
    coalesce(c.caught, 0) / nullif(b.all_attacks, 0) AS attack_recall
FROM budgets b LEFT JOIN curve c
    ON b.run_id = c.run_id AND 1000 * (flagged - c.caught) <= budget_per_mille * all_benign
QUALIFY row_number() OVER (PARTITION BY b.run_id, budget_per_mille ORDER BY score DESC) = 1"""

CALIBRATION_BINS = f"""
WITH {LOGGED}, stated AS (SELECT *, probability[prediction::INT + 1] AS confidence FROM logged)
SELECT run_id, least(floor(10 * confidence), 9)::INT AS bin_no, count(*) AS n_rows,
    count(*) FILTER (prediction = gt) AS n_correct, avg(confidence) AS mean_confidence,
    n_correct / n_rows AS accuracy
FROM stated GROUP BY 1, 2"""

MOST_CONFIDENT_ERRORS = f"""
WITH {LOGGED}, stated AS (SELECT *, probability[prediction::INT + 1] AS confidence FROM logged)
SELECT run_id, gt,
    (row_number() OVER (PARTITION BY run_id, gt ORDER BY confidence DESC, row_id))::INT AS error_rank,
    row_id, prediction::INT AS prediction, confidence, probability[gt + 1] AS gt_probability
FROM stated WHERE prediction <> gt QUALIFY error_rank <= 10"""

SUSPECT_LABELS = f"""
WITH {LOGGED}
SELECT experiment, row_id, gt, any_value(prediction)::INT AS taken_for, count(*) AS runs,
    avg(probability[prediction::INT + 1]) AS mean_confidence
FROM logged JOIN scoring_runs USING (run_id) GROUP BY 1, 2, 3
HAVING count(*) > 1 AND count(DISTINCT prediction) = 1 AND bool_and(prediction <> gt)"""

FIRST_CORRECT_POSITION = """
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY row_id) - 1 AS place
    FROM (SELECT DISTINCT * FROM scored_rows))
SELECT run_id, gt, min(row_id) AS first_row_id, arg_min(prediction, row_id)::INT AS first_prediction,
    min(row_id) FILTER (prediction = gt) AS first_correct_row_id,
    min(place) FILTER (prediction = gt) AS first_correct_position
FROM placed WHERE gt IS NOT NULL GROUP BY run_id, gt"""

CLASS_EXEMPLARS = """
SELECT run_id, gt, row_id, prediction::INT AS prediction, probability[gt + 1] AS gt_probability
FROM scored_rows JOIN scoring_runs USING (run_id)
WHERE run_stage = 'test' AND gt IN (7, 10, 11) AND (split_mode = 'holdout' OR prediction = gt)
QUALIFY row_number() OVER (PARTITION BY run_id, gt ORDER BY row_id) = 1"""
