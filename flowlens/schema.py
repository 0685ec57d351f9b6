"""Column names, table schemas and constants for flow data."""

# Features produced by the flow meter, in column order.
FEATURE_TYPES = {
    "src_port": "int",
    "dst_port": "int",
    "protocol": "int",
    "flow_duration": "bigint",
    "fwd_packets": "int",
    "bwd_packets": "int",
    "fwd_bytes": "bigint",
    "bwd_bytes": "bigint",
    "fwd_length_max": "int",
    "fwd_length_mean": "double",
    "fwd_length_std": "double",
    "bwd_length_max": "int",
    "bwd_length_mean": "double",
    "flow_bytes_s": "double",
    "flow_packets_s": "double",
    "flow_iat_mean": "double",
    "flow_iat_std": "double",
    "flow_iat_max": "bigint",
    "fwd_header_length": "bigint",
    "bwd_header_length": "bigint",
    "fin_count": "int",
    "syn_count": "int",
    "rst_count": "int",
    "psh_count": "int",
    "ack_count": "int",
    "urg_count": "int",
    "down_up_ratio": "double",
    "avg_packet_size": "double",
    "fwd_init_win": "int",
    "bwd_init_win": "int",
    "active_mean": "double",
    "idle_mean": "double",
}
FEATURES = tuple(FEATURE_TYPES)

# Capture file columns that identify a flow. As features, they would leak the lab set-up to the model.
CAPTURE_IDENTIFIERS = ("flow_id", "src_ip", "dst_ip", "timestamp")
IDENTIFIERS = (*CAPTURE_IDENTIFIERS, "flow_time")

# Non-feature columns: lineage metadata, targets and model outputs.
METADATA_COLUMNS = (
    "row_id",
    "dataset",
    "file_name",
    "test_dir",
    "side",
    "fold",
    "sample_no",
    "malformed_line",
)
TARGET_COLUMNS = ("label", "gt")
MODEL_COLUMNS = (
    "model_name",
    "features",
    "raw_prediction",
    "probability",
    "prediction",
    "predicted_label",
    "confidence",
    "phi",
)

# Attacks whose failed attempts are labelled with this suffix and excluded from training.
ATTEMPT_SUFFIX = " - Attempted"
ATTEMPTED_ATTACKS = (
    "Bot",
    "DoS GoldenEye",
    "DoS Hulk",
    "DoS Slowhttptest",
    "DoS slowloris",
    "FTP-Patator",
    "Infiltration",
    "SSH-Patator",
    "Web Attack - Brute Force",
    "Web Attack - XSS",
)
ATTEMPT_LABELS = tuple(attack + ATTEMPT_SUFFIX for attack in ATTEMPTED_ATTACKS)

BENIGN_CLASS = 0
BENIGN_LABEL = "BENIGN"

# Attacks that experiments hold out, count and explain, keyed by their default class ids.
HELDOUT_ATTACKS = {7: "FTP-Patator", 10: "PortScan", 11: "SSH-Patator"}
HELDOUT_CLASSES = tuple(HELDOUT_ATTACKS)

TRAIN = "train"
TEST = "test"

# A run id is a dd-mm-YYYY-HHMM timestamp, used as the suffix of the run's model and test set names.
RUN_ID_FORMAT = "%d-%m-%Y-%H%M"
RUN_ID_SPARK_FORMAT = "dd-MM-yyyy-HHmm"
RUN_ID_LENGTH = 15
TEST_SET_PREFIX = "test_data-"

FEATURE_COLUMNS = ", ".join(f"{name} {dtype}" for name, dtype in FEATURE_TYPES.items())
NODE_COLUMNS = (
    "tree_no int, node_no int, left_no int, right_no int, feature_no int, "
    "threshold double, gain double, class_counts array<double>"
)

TABLE_SCHEMAS = {
    "raw_flows": (
        "row_id bigint, flow_id string, src_ip string, dst_ip string, flow_time timestamp_ntz, "
        f"{FEATURE_COLUMNS}, label string"
    ),
    "csv_lines": (
        "line_id bigint, dataset string, file_name string, line_no bigint, line_text string"
    ),
    "saved_models": (
        "model_name string, split_mode string, num_trees int, max_depth int, "
        "feature_names array<string>, class_labels array<string>"
    ),
    "forest_nodes": f"model_name string, {NODE_COLUMNS}",
    "test_rows": f"row_id bigint, test_dir string, {FEATURE_COLUMNS}, gt int",
    "scoring_runs": (
        "run_id bigint, experiment string, split_mode string, run_stage string, "
        "max_depth int, num_trees int"
    ),
    "scored_rows": (
        "row_id bigint, run_id bigint, gt int, prediction double, probability array<double>"
    ),
}
