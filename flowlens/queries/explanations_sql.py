"""DuckDB reference query for base values. SHAP values are tested against brute-force enumeration instead."""

BASE_VALUES = """
WITH roots AS (
    SELECT model_name, (generate_subscripts(class_counts, 1) - 1)::INT AS class_id,
        unnest(class_labels) AS label, unnest(class_counts) / list_sum(class_counts) AS share
    FROM forest_nodes JOIN saved_models USING (model_name) WHERE node_no = 0)
SELECT model_name, class_id, label, avg(share) AS base_value,
    (count(*) FILTER (share > 0))::INT AS trees_with_class
FROM roots GROUP BY ALL"""
