"""DuckDB reference queries for the saved forest analyses."""

from flowlens.queries.inputs_sql import (
    FEATURE_NAMES,
    SAVED_INPUTS,
    SCORED,
    TREE_TRAVERSAL,
)

# The ancestor splits of each leaf, with the branch taken to reach that leaf.
_ANCESTRY = """leaves AS (
    SELECT *, list_sum(class_counts) AS cover FROM forest_nodes WHERE left_no = -1),
edges AS (SELECT *, unnest([left_no, right_no]) AS child FROM forest_nodes WHERE left_no <> -1),
climb AS (
    SELECT model_name, tree_no, node_no AS leaf, node_no AS child FROM leaves
    UNION ALL
    SELECT model_name, tree_no, leaf, node_no
    FROM climb JOIN edges USING (model_name, tree_no, child)),
ancestry AS (
    SELECT model_name, tree_no, leaf AS node_no, feature_no, threshold, child = left_no AS went_left
    FROM climb JOIN edges USING (model_name, tree_no, child))"""

MATCH_MODELS_TO_TEST_SETS = """
WITH claims AS (
    SELECT 'test_data-' || right(model_name, 15) AS test_dir, model_name,
        left(model_name, -16) AS dataset
    FROM saved_models),
sets AS (SELECT test_dir, count(*) AS n, count(DISTINCT gt) AS classes FROM test_rows GROUP BY 1),
paired AS (
    SELECT *, strptime(right(test_dir, 15), '%d-%m-%Y-%H%M') AS saved_at
    FROM claims FULL JOIN sets USING (test_dir))
SELECT test_dir, model_name, dataset, saved_at, coalesce(n, 0) AS n_rows,
    coalesce(classes, 0)::INT AS n_classes,
    CASE WHEN model_name IS NULL THEN 'no_model' WHEN n IS NULL THEN 'no_test_set'
        WHEN count(*) OVER (PARTITION BY test_dir) > 1 THEN 'shared' ELSE 'ok' END AS status,
    model_name IS NOT NULL AND rank() OVER (PARTITION BY dataset ORDER BY saved_at DESC) = 1 AS newest
FROM paired"""

SPLIT_CLASS_AUDIT = """
WITH sets AS (
    SELECT test_dir, count(*) AS set_rows, bool_and(gt IN (7, 10, 11)) AS only_held_out
    FROM test_rows GROUP BY 1),
wanted AS (SELECT *, unnest([7, 10, 11]) AS gt FROM sets)
SELECT test_dir, gt, count(row_id) AS class_rows, set_rows, class_rows / set_rows AS class_share,
    only_held_out
FROM wanted LEFT JOIN test_rows USING (test_dir, gt) GROUP BY test_dir, gt, set_rows, only_held_out"""

ASSEMBLE_FEATURES = f"""
WITH {SAVED_INPUTS}
SELECT model_name, row_id, [x[list_position({FEATURE_NAMES}, name)] FOR name IN feature_names] AS features, gt
FROM inputs JOIN saved_models USING (model_name)"""

RESCORE_SAVED_RUNS = f"""
WITH RECURSIVE {SAVED_INPUTS}, {SCORED}
SELECT model_name, row_id, gt, prediction, predicted_label, confidence, prediction = gt AS correct
FROM scored"""

UNSEEN_ATTACK_OUTCOMES = f"""
WITH RECURSIVE {SAVED_INPUTS}, {SCORED},
attack_scores AS (
    SELECT model_name, row_id, sum(if(class_id > 0, vote, 0)) / sum(vote) AS attack_score
    FROM votes GROUP BY ALL)
SELECT model_name, gt, prediction, predicted_label, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY model_name, gt) AS share_of_true,
    avg(attack_score) AS mean_attack_score
FROM scored JOIN attack_scores USING (model_name, row_id)
WHERE split_mode = 'holdout' AND gt IN (7, 10, 11) GROUP BY 1, 2, 3, 4"""

SMALLER_FOREST_SCORES = f"""
WITH RECURSIVE {SAVED_INPUTS}, {TREE_TRAVERSAL},
cuts AS (
    SELECT model_name, tree_limit, least(tree_limit, num_trees) AS trees_used,
        unnest([2, 5, 10, 30]) AS depth_limit
    FROM (SELECT *, unnest([5, 20, 50, 100]) AS tree_limit FROM saved_models)),
votes AS (
    SELECT model_name, tree_limit, depth_limit, trees_used, row_id, class_id,
        sum(share / trees_used) AS p
    FROM walk JOIN shares USING (model_name, tree_no, node_no) JOIN cuts USING (model_name)
    WHERE tree_no < tree_limit AND (depth = depth_limit OR leaf AND depth < depth_limit)
    GROUP BY ALL),
tied AS (
    SELECT * FROM votes
    QUALIFY p >= max(p) OVER (PARTITION BY model_name, tree_limit, depth_limit, row_id) - 1e-9),
predicted AS (SELECT * EXCLUDE (class_id, p), min(class_id) AS prediction FROM tied GROUP BY ALL)
SELECT model_name, tree_limit, depth_limit, trees_used, count(*) AS n_rows,
    count(*) FILTER (prediction = gt) AS n_correct, n_correct / n_rows AS accuracy
FROM predicted JOIN inputs USING (model_name, row_id) GROUP BY 1, 2, 3, 4"""

TREE_SHAPES = f"""
WITH RECURSIVE {_ANCESTRY},
depths AS (
    SELECT model_name, tree_no, node_no, cover, count(went_left) AS depth
    FROM leaves LEFT JOIN ancestry USING (model_name, tree_no, node_no) GROUP BY ALL),
sizes AS (
    SELECT model_name, tree_no, count(*)::INT AS nodes,
        count(DISTINCT nullif(feature_no, -1))::INT AS features_used
    FROM forest_nodes GROUP BY ALL)
SELECT model_name, tree_no, nodes, count(*)::INT AS leaves, max(depth)::INT AS tree_depth,
    sum(depth * cover) / sum(cover) AS mean_leaf_depth, features_used,
    bool_or(depth >= max_depth) AS at_depth_limit
FROM depths JOIN sizes USING (model_name, tree_no) JOIN saved_models USING (model_name)
GROUP BY ALL"""

LEAF_RULES = f"""
WITH RECURSIVE {_ANCESTRY}
SELECT model_name, tree_no, node_no, feature_names[a.feature_no + 1] AS feature,
    max(a.threshold) FILTER (NOT went_left) AS lower_bound,
    min(a.threshold) FILTER (went_left) AS upper_bound, count(*)::INT AS splits,
    class_labels[list_position(class_counts, list_max(class_counts))] AS leaf_label,
    cover, list_max(class_counts) / cover AS purity
FROM ancestry a JOIN leaves USING (model_name, tree_no, node_no) JOIN saved_models USING (model_name)
GROUP BY ALL"""

SPLIT_GAIN_IMPORTANCE = """
WITH weighed AS (
    SELECT *, gain * list_sum(class_counts) AS weight FROM forest_nodes WHERE left_no <> -1),
shares AS (
    SELECT model_name, feature_no, weight / sum(weight) OVER (PARTITION BY model_name, tree_no)
        / count(DISTINCT tree_no) OVER (PARTITION BY model_name) AS share
    FROM weighed),
named AS (
    SELECT model_name, unnest(feature_names) AS feature,
        generate_subscripts(feature_names, 1) - 1 AS feature_no
    FROM saved_models),
totals AS (
    SELECT model_name, feature, count(share) AS splits, coalesce(sum(share), 0) AS importance
    FROM named LEFT JOIN shares USING (model_name, feature_no) GROUP BY ALL)
SELECT *, (row_number() OVER (PARTITION BY model_name ORDER BY round(importance, 9) DESC, feature))::INT
    AS feature_rank
FROM totals"""
