"""Small test tables of edge-case rows. All content, including corrupted text, is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flowlens.queries.inputs import SERVING_MODEL
from flowlens.schema import FEATURE_TYPES, FEATURES, TABLE_SCHEMAS

INF, NAN = float("inf"), float("nan")

# The synthetic trees split only on these features, so that all feature subsets can be enumerated.
SPLIT_FEATURES = ("dst_port", "fwd_packets", "flow_bytes_s", "syn_count", "idle_mean")

# Sorted by code point. The last two sort in the opposite order in UTF-16.
LABELS = [
    "",
    " BENIGN",
    'A "quoted" \\ label',
    "BENIGN",
    "Bot",
    "DDoS",
    "DDoS - Attempted",
    "FTP-Patator",
    "Heartbleed",
    "Infiltration",
    "PortScan",
    "SSH-Patator",
    "XSS ",
    "benign",
    "bot - attempted",
    "null",
    "Ａ wide",
    "😀 astral",
]
ATTEMPTED_LABELS = [
    "Bot - Attempted",
    "note: DoS Hulk - Attempted and Bot - Attempted " + "x" * 3000,
]

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    )


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write every table as Parquet with its rows in random order. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        rows = list(tables.get(table_name, []))
        random.Random(0).shuffle(rows)
        pq.write_table(
            make_arrow_table(table_name, rows), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def make_flow(**overrides) -> dict:
    """Build a flow record with every feature set to 1 unless overridden."""
    return {name: 1 for name in FEATURES} | overrides


def _generate_random_features(rng: random.Random) -> dict:
    features = {
        name: (
            rng.choice([-1.5, 0.0, 1.0, 2.0, rng.uniform(0, 4)])
            if dtype == "double"
            else rng.randrange(4)
        )
        for name, dtype in FEATURE_TYPES.items()
    }
    return features | {
        "urg_count": 0,
        "active_mean": 0.1,
        "flow_duration": 10**7 + rng.randrange(99),
    }


def raw_flows() -> list[dict]:
    rng = random.Random(1)
    # The timestamps span the spring DST transition in Europe/Berlin.
    start = datetime(2024, 3, 30, 23, 0)
    gaps = [
        timedelta(0),
        timedelta(seconds=45),
        timedelta(seconds=600),
        timedelta(0, 600, 1),
    ]
    rows, flow_time = [], start
    for i in range(160):
        flow_time += rng.choice(gaps)
        rows.append(
            _generate_random_features(rng)
            | {
                "flow_id": rng.choice([None, "a", "A", f"f{i}"]),
                "src_ip": rng.choice(["10.0.0.1"] * 8 + ["::1", None]),
                "dst_ip": rng.choice(["192.0.2.1", "192.0.2.2", None]),
                "flow_time": None if i % 23 == 0 else flow_time,
                "label": (LABELS + ATTEMPTED_LABELS + [None] + ["BENIGN"] * 8)[i % 29],
            }
        )
    rows += [
        rows[3] | {"flow_id": f"copy{n % 7}", "src_ip": f"10.0.1.{n % 3}"}
        for n in range(90)
    ]
    rows += [
        rows[4] | {"flow_time": start + timedelta(days=days)} for days in (-1, 0, 1)
    ]
    rows += [rows[5] | {"label": label} for label in ("Bot", "benign", "Bot")]
    rows += [rows[7] | {"idle_mean": zero, "flow_time": None} for zero in (0.0, -0.0)]
    rows += [
        rows[8] | {"flow_bytes_s": invalid_value}
        for invalid_value in (None, NAN, NAN, INF, -INF)
    ]
    rows += [
        rows[9] | {"src_port": None},
        rows[9] | {"src_port": None, "idle_mean": NAN},
        {},
    ]
    row_ids = rng.sample(range(-50, 5000), len(rows))
    return [row | {"row_id": row_id * 10**9} for row, row_id in zip(rows, row_ids)]


def csv_lines() -> list[dict]:
    rng = random.Random(2)
    all_columns = [*FEATURES, "label"]

    def make_file_lines(
        columns: list[str], num_regular_rows: int, edge_cases: list[dict] = ()
    ) -> list[str]:
        headers = [
            rng.choice(["", " "]) + name.replace("_", rng.choice(" /.")).title()
            for name in columns
        ]
        rows = [
            _generate_random_features(rng)
            | {"label": (LABELS + ATTEMPTED_LABELS)[i % 20]}
            | overrides
            for i, overrides in enumerate([{}] * num_regular_rows + list(edge_cases))
        ]
        lines = [
            ",".join(
                (
                    str(row.get(name, "x"))
                    if columns.index(name) == position
                    else "second copy"
                )
                for position, name in enumerate(columns)
            )
            for row in rows
        ]
        return [",".join(headers), *lines]

    numeric_strings = [
        "+6",
        "6E0",
        " 6.0 ",
        "6.",
        ".5",
        "-0.0",
        "1e-400",
        "007",
        "2147483648",
        "-2147483648",
        "9223372036854775808",
        "",
        "  ",
        "inf",
        "-INFINITY",
        "+Inf",
        "NaN",
        "-nan",
        "1d",
        "0x1p3",
        "1 2",
        "12..5",
        ".",
        "-",
        "1e",
        "\t6",
        "six",
        "٣",
        "1" * 20_000 + "x",
    ]
    edge_cases = [{"protocol": text, "label": "BENIGN"} for text in numeric_strings]
    edge_cases += [
        {"idle_mean": "?", "dst_port": "?"},
        {"idle_mean": "?"},
        {"label": "  "},
        {"label": '""'},
    ]
    edge_cases += [
        {"fwd_bytes": 2**31},
        {"bwd_bytes": 2**63},
        {"fwd_packets": -(2**31)},
    ]
    main_lines = make_file_lines(all_columns, 60, edge_cases)
    main_lines += [
        "",
        "   ",
        main_lines[0],
        "," * 32,
        main_lines[1][:20],
        main_lines[1] + ",1",
        main_lines[2],
        main_lines[2],
    ]
    files = {
        ("original", "a.csv"): main_lines,
        ("original", "B again.csv"): main_lines[:9],
        ("original", "_only header %41+[1].csv.gz"): make_file_lines(all_columns, 0),
        ("original", "no label.csv"): make_file_lines(list(FEATURES), 2) + [""],
        ("corrected", "a.csv"): make_file_lines(
            ["flow_id", *all_columns[::-1], "timestamp", "dst_port"], 50
        ),
        ("corrected", "ä:1.csv"): make_file_lines(all_columns[1:], 2),
        ("corrected", "blank header.csv"): ["", "1", ""],
        ("_tiny set=1", "007"): make_file_lines(all_columns, 0, [{"label": "Bot"}]),
        ("unusable", "a.csv"): make_file_lines(["label"], 1),
    }
    line_records = [
        {
            "dataset": dataset,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": text,
        }
        for (dataset, file_name), lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return [record | {"line_id": 10_000 - i} for i, record in enumerate(line_records)]


def generate_random_tree(
    rng: random.Random,
    feature_names: list[str],
    classes: list[int],
    num_classes: int,
    depth: int,
):
    """Return the nodes of a decision tree that splits repeatedly on a few features, with random node IDs."""
    node_ids = iter(rng.sample(range(1, 1000), 999))
    nodes = []

    def build_subtree(node_no: int, remaining_depth: int) -> list[float]:
        if remaining_depth == 0 or (node_no and rng.random() < 0.2):
            class_counts = [0.0] * num_classes
            for class_id in rng.choices(classes, k=rng.randrange(1, 4)):
                class_counts[class_id] += rng.choice([1, 1, 2.5, 40])
            split = {
                "left_no": -1,
                "right_no": -1,
                "feature_no": -1,
                "threshold": NAN,
                "gain": -1,
            }
        else:
            split = {
                "left_no": next(node_ids),
                "right_no": next(node_ids),
                "feature_no": feature_names.index(rng.choice(SPLIT_FEATURES)),
                "threshold": rng.choice([0.0, 1.0, 1.5, 2.0]),
                "gain": rng.uniform(0.01, 0.5),
            }
            left_counts = build_subtree(split["left_no"], remaining_depth - 1)
            right_counts = build_subtree(split["right_no"], remaining_depth - 1)
            class_counts = [a + b for a, b in zip(left_counts, right_counts)]
        nodes.append(split | {"node_no": node_no, "class_counts": class_counts})
        return class_counts

    build_subtree(0, depth)
    return nodes


def make_saved_forests() -> tuple[list[dict], list[dict]]:
    rng = random.Random(3)
    model_specs = [
        (SERVING_MODEL, "random", [0, 0, 1, 7, 10], 12, [5, 0, 3, 6]),
        ("corrected-31-03-2024-0230", "holdout", [0, 1, 2], 12, [4, 2]),
        ("branch-office-31-03-2024-0230", "random", [0, 1], 2, [3]),
        ("stumps-01-01-2023-0000", "holdout", [0, 3], 5, [0, 0]),
        ("untested-29-02-2024-2359", "random", [0], 1, [1]),
    ]
    models, nodes = [], []
    for name, split_mode, classes, num_classes, depths in model_specs:
        feature_names = rng.sample(FEATURES, len(FEATURES))
        models.append(
            {
                "model_name": name,
                "split_mode": split_mode,
                "num_trees": len(depths),
                "max_depth": 4,
                "feature_names": feature_names,
                "class_labels": LABELS[3 : 3 + num_classes],
            }
        )
        for tree_no, depth in enumerate(depths):
            tree = generate_random_tree(rng, feature_names, classes, num_classes, depth)
            nodes += [node | {"model_name": name, "tree_no": tree_no} for node in tree]
    return models, nodes


def make_saved_test_rows() -> list[dict]:
    rng = random.Random(4)
    row_counts = {
        "02-04-2024-0930": 47,
        "31-03-2024-0230": 20,
        "01-01-2023-0000": 1,
        "09-09-2020-0909": 3,
    }
    rows = [
        _generate_random_features(rng)
        | {"test_dir": f"test_data-{run_id}", "gt": (7, 0, 10, 1, 11, 14)[n % 6]}
        for run_id, row_count in row_counts.items()
        for n in range(row_count)
    ]
    rows += [rows[0]] * 13
    return [
        row | {"row_id": row_id}
        for row, row_id in zip(rows, rng.sample(range(999), len(rows)))
    ]


def make_scoring_runs() -> tuple[list[dict], list[dict]]:
    rng = random.Random(5)
    default_classes = [0, 0, 0, 1, 7, 10, 11, None]
    run_specs = [
        ("oak", "random", "test", default_classes, [0, 1, 7, 10]),
        ("oak", "random", "test", default_classes, [1, 7]),
        ("oak", "holdout", "test", [7, 10, 11], [0, 1]),
        ("Oak", "random", "test", [0], [0, 2]),
        ("elm", "random", "validation", default_classes, [0, 7]),
        ("elm", "random", "validation", [0], [0]),
        ("elm", "random", "validation", [0], [0]),
        ("elm", "random", "validation", [None], [0]),
        ("ash", "holdout", "test", [], []),
        ("unlisted", "random", "test", default_classes, [0, 1]),
    ]
    runs, rows = [], []
    for run_id, (
        experiment,
        split_mode,
        stage,
        true_classes,
        predicted_classes,
    ) in enumerate(run_specs):
        runs.append(
            {
                "run_id": run_id,
                "experiment": experiment,
                "split_mode": split_mode,
                "run_stage": stage,
                "max_depth": 30 - run_id,
                "num_trees": 50,
            }
        )
        for row_id in rng.sample(range(70), 60 if true_classes else 0):
            gt = rng.choice(true_classes)
            prediction = rng.choice(predicted_classes)
            probability = [0.0] * (max(gt or 0, prediction) + rng.randrange(1, 3))
            probability[rng.randrange(len(probability))] = rng.choice(
                [0.1, 0.3, rng.random() / 2]
            )
            probability[prediction] = rng.choice(
                [0.5, 0.7, 1.0, 0.5 + rng.random() / 2]
            )
            row = {
                "row_id": row_id,
                "run_id": run_id,
                "gt": gt,
                "prediction": prediction,
            }
            rows += [row | {"probability": probability}] * rng.choice([1, 1, 1, 2, 12])
    return runs[:-1], rows


def make_all_tables() -> dict[str, list[dict]]:
    models, nodes = make_saved_forests()
    runs, scored_rows = make_scoring_runs()
    return {
        "raw_flows": raw_flows(),
        "csv_lines": csv_lines(),
        "saved_models": models,
        "forest_nodes": nodes,
        "test_rows": make_saved_test_rows(),
        "scoring_runs": runs,
        "scored_rows": scored_rows,
    }
