"""Tests that compare each SHAP report with a brute-force reference on the edge-case tables."""

import math
from collections import defaultdict
from functools import cache
from statistics import fmean
from typing import NamedTuple

import pytest

from flowlens.operators.importance import estimate_shap_importance, required_sample_size
from flowlens.queries import explanations, traffic
from flowlens.queries.inputs import SERVING_MODEL, load_live_traffic
from flowlens.schema import FEATURES, HELDOUT_CLASSES
from tests import odd_tables
from tests.brute_force import ReferenceForest
from tests.support import assert_same_rows, to_records

pytestmark = pytest.mark.usefixtures("side_by_side")

parametrize_sessions = pytest.mark.parametrize("session", ["roomy", "cramped"])

MODELS, NODES = odd_tables.make_saved_forests()
FORESTS = {model["model_name"]: ReferenceForest(model, NODES) for model in MODELS}


class Case(NamedTuple):
    forest: ReferenceForest
    row: dict
    prediction: int
    phi: dict

    @classmethod
    def of(cls, forest: ReferenceForest, row: dict) -> "Case":
        return cls(forest, row, forest.prediction(row), forest.shapley(row))

    @property
    def key(self) -> dict:
        return {"model_name": self.forest.name, "row_id": self.row["row_id"]}

    def about(self, feature: str, class_id: int) -> dict:
        phi_by_class = self.phi[feature]
        phi = round(phi_by_class[class_id], 9) if class_id < len(phi_by_class) else 0.0
        return {
            "feature": feature,
            "feature_value": float(self.row[feature]),
            "phi": phi,
        }


@cache
def saved_cases() -> list[Case]:
    rows = odd_tables.make_saved_test_rows()
    return [
        Case.of(forest, row)
        for forest in FORESTS.values()
        for row in forest.own_rows(rows)
    ]


@cache
def live_cases() -> list[Case]:
    return [
        Case.of(FORESTS[SERVING_MODEL], row)
        for row in odd_tables.raw_flows()
        if all(
            row.get(name) is not None and math.isfinite(row[name]) for name in FEATURES
        )
    ]


def group_by_key(cases, key_fn) -> dict:
    groups = defaultdict(list)
    for case in cases:
        groups[key_fn(case)].append(case)
    return groups


def rank_rows(rows: list[dict], score_fn, rank_col: str) -> list[dict]:
    sorted_rows = sorted(rows, key=lambda row: (-score_fn(row), row["feature"]))
    return [row | {rank_col: rank} for rank, row in enumerate(sorted_rows, start=1)]


@parametrize_sessions
def test_shap_values(sessions, session, odd_dir):
    expected = [
        case.key | {"gt": case.row["gt"]} | case.about(name, case.row["gt"])
        for case in saved_cases()
        for name in FEATURES
    ]
    assert_same_rows(explanations.shap_values(sessions[session], odd_dir), expected)


@pytest.mark.parametrize("class_id", [0, 7])
def test_shap_values_wide(spark, odd_dir, class_id):
    expected = [
        case.key | {name: case.about(name, class_id)["phi"] for name in FEATURES}
        for case in saved_cases()
    ]
    assert_same_rows(explanations.shap_values_wide(spark, odd_dir, class_id), expected)


@parametrize_sessions
def test_contribution_table(sessions, session, odd_dir):
    candidates = [
        case
        for case in saved_cases()
        if case.row["gt"] in HELDOUT_CLASSES
        and (case.forest.split_mode == "holdout" or case.prediction == case.row["gt"])
    ]
    assert {case.forest.split_mode for case in candidates} == {"holdout", "random"}
    expected = []
    for group in group_by_key(
        candidates, lambda case: (case.forest, case.row["gt"])
    ).values():
        case = min(group, key=lambda case: case.row["row_id"])
        for class_id, running_total in enumerate(
            case.forest.probability(case.row, known=())
        ):
            contributions = [case.about(name, class_id) for name in FEATURES]
            for contribution in rank_rows(
                contributions, lambda row: abs(row["phi"]), "feature_rank"
            ):
                running_total += case.phi[contribution["feature"]][class_id]
                direction = int(contribution["phi"] > 0) - int(contribution["phi"] < 0)
                plot_fields = {
                    "class_id": class_id,
                    "gt": case.row["gt"],
                    "running_total": running_total,
                }
                expected.append(
                    case.key | plot_fields | contribution | {"direction": direction}
                )
    assert_same_rows(
        explanations.contribution_table(sessions[session], odd_dir), expected
    )


def test_additivity_check(spark, odd_dir):
    expected = [
        case.key
        | {
            "prediction": case.prediction,
            "probability": case.forest.probability(case.row)[case.prediction],
            "base_value": case.forest.probability(case.row, known=())[case.prediction],
            "push_up": sum(max(phi[case.prediction], 0.0) for phi in case.phi.values()),
            "push_down": sum(
                min(phi[case.prediction], 0.0) for phi in case.phi.values()
            ),
            "additive": True,
        }
        for case in saved_cases()
    ]
    assert_same_rows(explanations.shap_additivity_check(spark, odd_dir), expected)


def test_shap_values_are_additive_for_deep_saved_forests(spark, medium_dir):
    rows = to_records(explanations.shap_additivity_check(spark, medium_dir))
    assert rows and all(row["additive"] for row in rows)


@parametrize_sessions
def test_feature_ranking(sessions, session, odd_dir):
    expected = []
    for forest, cases in group_by_key(saved_cases(), lambda case: case.forest).items():
        for class_id in range(len(forest.labels)):
            feature_means = [
                {
                    "model_name": forest.name,
                    "class_id": class_id,
                    "feature": name,
                    "mean_abs_phi": round(
                        fmean(abs(c.phi[name][class_id]) for c in cases), 9
                    ),
                    "mean_phi": fmean(c.phi[name][class_id] for c in cases),
                }
                for name in FEATURES
            ]
            expected += rank_rows(
                feature_means, lambda row: row["mean_abs_phi"], "feature_rank"
            )
    assert_same_rows(
        explanations.shap_feature_ranking(sessions[session], odd_dir), expected
    )


def test_missed_attack_drivers(spark, odd_dir):
    false_negatives = [
        case for case in saved_cases() if case.row["gt"] > 0 and case.prediction == 0
    ]
    expected = []
    for (forest, gt), cases in group_by_key(
        false_negatives, lambda case: (case.forest, case.row["gt"])
    ).items():
        feature_means = [
            {
                "model_name": forest.name,
                "gt": gt,
                "feature": name,
                "misses": len(cases),
                "mean_phi": round(fmean(case.phi[name][0] for case in cases), 9),
                "mean_value": fmean(case.row[name] for case in cases),
            }
            for name in FEATURES
        ]
        expected += rank_rows(
            feature_means, lambda row: row["mean_phi"], "driver_rank"
        )[:5]
    assert expected
    assert_same_rows(explanations.missed_attack_drivers(spark, odd_dir), expected)


@parametrize_sessions
def test_shap_dependence(sessions, session, odd_dir):
    expected = []
    for forest, cases in group_by_key(saved_cases(), lambda case: case.forest).items():
        for name in FEATURES:
            by_decile = defaultdict(list)
            for case in cases:
                rank = sum(other.row[name] < case.row[name] for other in cases)
                by_decile[10 * rank // len(cases)].append(
                    (float(case.row[name]), case.phi[name][0])
                )
            for decile, value_phi_pairs in by_decile.items():
                values, phi = zip(*value_phi_pairs)
                expected.append(
                    {
                        "model_name": forest.name,
                        "feature": name,
                        "decile": decile,
                        "n_rows": len(phi),
                    }
                    | {"min_value": min(values), "max_value": max(values)}
                    | {"mean_phi": fmean(phi), "min_phi": min(phi), "max_phi": max(phi)}
                )
    assert_same_rows(explanations.shap_dependence(sessions[session], odd_dir), expected)


@parametrize_sessions
def test_alert_reasons(sessions, session, odd_dir):
    expected = [
        {
            "row_id": case.row["row_id"],
            "predicted_label": case.forest.labels[case.prediction],
        }
        | reason
        for case in live_cases()
        if case.prediction > 0
        for reason in rank_rows(
            [case.about(name, case.prediction) for name in FEATURES],
            lambda r: r["phi"],
            "reason_rank",
        )[:3]
    ]
    assert expected
    assert_same_rows(traffic.alert_top_reasons(sessions[session], odd_dir), expected)


def test_importance_estimate_is_exact_on_small_input(spark, odd_dir):
    cases = live_cases()
    expected = [
        {
            "feature": name,
            "flows": len(cases),
            "mean_abs_phi": fmean(abs(c.phi[name][0]) for c in cases),
        }
        for name in FEATURES
    ]
    assert_same_rows(traffic.approx_shap_importance(spark, odd_dir), expected)


def test_sampled_importance_is_deterministic_and_within_error_bounds(spark, medium_dir):
    flows, forest = load_live_traffic(spark, medium_dir, SERVING_MODEL)
    exact = {
        row.feature: row for row in estimate_shap_importance(flows, forest).collect()
    }
    error_bounds = {"relative_error": 0.3, "absolute_error": 0.01}
    assert (
        required_sample_size(**error_bounds, means=32, risk=0.001)
        < exact["protocol"].flows / 2
    )
    sampled_df = estimate_shap_importance(flows, forest, **error_bounds)
    for row in sampled_df.collect():
        assert row.flows == exact[row.feature].flows
        exact_mean = exact[row.feature].mean_abs_phi
        assert abs(row.mean_abs_phi - exact_mean) <= 0.3 * exact_mean + 0.01
    assert_same_rows(
        sampled_df,
        estimate_shap_importance(flows.repartition(5), forest, **error_bounds),
    )


def test_permutation_importance_is_close_to_expected_value(spark, tmp_path_factory):
    forest, num_copies = FORESTS[SERVING_MODEL], 200
    rows = [
        row | {"gt": forest.prediction(row)}
        for row in forest.own_rows(odd_tables.make_saved_test_rows())
    ]
    rows[:10] = [row | {"gt": 1} for row in rows[:10]]
    # Copies of a row are adjacent, so a permutation that only swaps neighbouring rows would have no effect.
    replicated_rows = [
        rows[row_id // num_copies] | {"row_id": row_id}
        for row_id in range(len(rows) * num_copies)
    ]
    folder = tmp_path_factory.mktemp("copies")
    data_dir = odd_tables.write_tables(
        folder, saved_models=MODELS, forest_nodes=NODES, test_rows=replicated_rows
    )
    result = to_records(explanations.permutation_importance(spark, data_dir))

    is_correct = [forest.prediction(row) == row["gt"] for row in rows]
    assert sorted(row["feature"] for row in result) == sorted(FEATURES)
    for actual in result:
        name = actual["feature"]
        assert actual["accuracy"] == pytest.approx(fmean(is_correct))
        if name not in odd_tables.SPLIT_FEATURES:
            assert actual["accuracy_drop"] == 0
            continue
        accuracy_drops = [
            was_correct
            - (forest.prediction(row | {name: source_row[name]}) == row["gt"])
            for row, was_correct in zip(rows, is_correct)
            for source_row in rows
        ]
        expected_flips = fmean(map(abs, accuracy_drops)) * len(replicated_rows)
        assert abs(actual["accuracy_drop"] - fmean(accuracy_drops)) <= (
            5 * math.sqrt(expected_flips) + 3
        ) / len(replicated_rows)
    assert_same_rows(
        explanations.permutation_importance(spark, data_dir), result, tolerance=0
    )


@pytest.mark.parametrize(
    "query",
    [
        explanations.contribution_table,
        explanations.shap_dependence,
        explanations.shap_feature_ranking,
        explanations.permutation_importance,
        traffic.alert_top_reasons,
        traffic.approx_shap_importance,
    ],
)
def test_empty_input_returns_no_explanations(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
