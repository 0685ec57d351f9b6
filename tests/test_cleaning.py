"""Tests for ingesting and cleaning CSV files into processed flows. The dirty CSV data is synthetic."""

import bz2
import gzip
import zlib
from collections import defaultdict
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from flowlens.operators import cleaning, labels
from flowlens.operators.exemplars import take_working_sample
from flowlens.plans.prepare import REJECTED_FILES, prepare_folder, prepare_table
from flowlens.queries.captures import read_flows
from flowlens.queries.captures_sql import READ_FLOW_FILES
from flowlens.queries.steps_sql import CLEAN_FLOWS
from flowlens.session import MAX_CLASSES
from flowlens.sources import captures
from flowlens.sources.storage import Location, cached
from flowlens.sources.tables import load
from tests import odd_tables
from tests.support import assert_same_rows, get_physical_plan, to_records, run_sql

DIRTY_CSV = """\
Flow ID, Src IP, Dst IP, Timestamp, Dst Port, Flow Duration,Flow Bytes/s, Label
f1,10.0.0.1,10.0.1.1,2024-01-01 08:01:00,80,100,1.5,BENIGN
f2,10.0.0.2,10.0.1.1,2024-01-01 08:02:00,80,100,1.5,BENIGN
f3,10.0.0.3,10.0.1.1,2024-01-01 08:03:00,80,100,1.5,PortScan
f4,10.0.0.4,10.0.1.1,2024-01-01 08:04:00,22,0,Infinity,SSH-Patator
f5,10.0.0.5,10.0.1.1,2024-01-01 08:05:00,22,0,-Infinity,SSH-Patator
f6,10.0.0.6,10.0.1.1,2024-01-01 08:06:00,22,0,NaN,SSH-Patator
f7,10.0.0.7,10.0.1.1,2024-01-01 08:07:00,22,,2.0,SSH-Patator
f8,10.0.0.8,10.0.1.1,2024-01-01 08:08:00,21,30,3.0,FTP-Patator - Attempted
f9,,10.0.1.1,2024-01-01 08:09:00,21,40,4.0,FTP-Patator
f10,10.0.0.10,10.0.1.1,2024-01-01 08:10:00,80,50,5.0,DDoS - Attempted
"""
REORDERED_CSV = """\
label,Dst. Port,Flow Bytes/s,Flow Duration, Dst Port\r
BENIGN,80,1.50,100,999\r
Bot,81,inf,1,999\r
Worm,82,6,7,999\r
Glued,83,6,7,999Worm,82,6,7,999\r
"""


@pytest.mark.parametrize(
    "features", [("dst_port", "flow_duration", "flow_bytes_s"), None]
)
def test_prepare_folder_cleans_dirty_csv_files(workspace, features, caplog):
    raw_dir = Path(workspace.raw.path) / "lab [1]"
    raw_dir.mkdir(parents=True)
    (raw_dir / "monday 100%.csv").write_text(DIRTY_CSV)
    (raw_dir / "tuesday.csv.gz").write_bytes(gzip.compress(REORDERED_CSV.encode()))
    (raw_dir / "header only.csv").write_text(DIRTY_CSV.splitlines()[0])
    (raw_dir / "empty.csv").touch()
    (raw_dir / "stray.csv").write_text("Dst Port,Comment,Label\n1,2,BENIGN\n")
    assert sorted(
        map(tuple, prepare_folder(workspace, "lab [1]", features).collect())
    ) == [
        (21, 40, 4.0, "FTP-Patator", 2),
        (80, 50, 5.0, "DDoS - Attempted", 1),
        (80, 100, 1.5, "BENIGN", 0),
        (80, 100, 1.5, "PortScan", 3),
        (82, 7, 6.0, "Worm", 4),
    ]
    rejected = (
        workspace.read_report("lab [1]", REJECTED_FILES)
        .select("file_name", "missing")
        .collect()
    )
    assert (
        rejected == [("stray.csv", ["flow_duration", "flow_bytes_s"])]
        and REJECTED_FILES in caplog.text
    )

    (raw_dir / "monday 100%.csv").write_text(DIRTY_CSV.splitlines()[0])
    assert prepare_folder(workspace, "lab [1]", features).count() == 2
    assert labels.class_labels(workspace.processed_flows("lab [1]")[1]) == (
        "BENIGN",
        "Worm",
    )


def test_permissive_reader_unions_files_by_column_name(folder):
    (Path(folder.path) / "a.csv").write_text(
        " Avg. Size, Port, Port , Label\n1.5,80,81,007\n2.5\n"
    )
    (Path(folder.path) / "c.csv").write_text(
        "port,label\n\nport,label\n81,Bot82,Worm\n"
    )
    (Path(folder.path) / "b.csv").write_text(
        "label,Flow ID,avg size,port\nBot,f1,n/a,22\nBot,f2,inf,23\n"
    )
    flows = captures.read_flows(folder)
    expected_types = {
        "Avg. Size": "double",
        "Port": "int",
        "Label": "string",
        "Flow ID": "string",
    }
    assert flows.dtypes == [*expected_types.items(), ("malformed_line", "string")]
    assert set(flows.collect()) == {
        (1.5, 80, "007", None, None),
        (None, 22, "Bot", "f1", None),
        (float("inf"), 23, "Bot", "f2", None),
        (None, None, None, None, "2.5"),
        (None, None, None, None, "81,Bot82,Worm"),
    }


def test_many_header_variants_are_read_in_one_scan_without_shuffle(folder):
    for i in range(201):
        (Path(folder.path) / f"{i}.csv").write_text(f"{' ' * i}Port,Label\n{i},x\n")
    for flows in (
        captures.read_flows(folder),
        captures.read_flow_files(folder, ["port"]),
    ):
        plan = get_physical_plan(flows)
        assert (
            plan.count("FileScan") == 1
            and "Sort" not in plan
            and "Exchange hash" not in plan
        )
        assert sorted(port for (port,) in flows.select("port").collect()) == list(
            range(201)
        )


@pytest.mark.parametrize(
    "suffix, compress",
    [("", bytes), (".bz2", bz2.compress), (".deflate", zlib.compress)],
)
def test_reads_headers_from_plain_and_compressed_files(folder, suffix, compress):
    for name, text in {
        "a": "\ufeffPort,Label\r1,x\r",
        "b": "Label,Port\r\ny,2",
    }.items():
        (Path(folder.path) / f"{name}.csv{suffix}").write_bytes(compress(text.encode()))
    assert sorted(
        row.header for row in captures.read_file_headers(folder).collect()
    ) == ["Label,Port", "Port,Label"]


def test_permissive_reader_returns_superset_of_strict_reader(spark, small_dir):
    strict_rows = run_sql(
        f"SELECT * EXCLUDE (dataset, file_name) FROM ({READ_FLOW_FILES})", small_dir
    )
    expected = spark.createDataFrame(strict_rows)
    assert (
        len(strict_rows)
        and expected.exceptAll(
            read_flows(spark, small_dir).to(expected.schema)
        ).isEmpty()
    )


def test_unknown_dataset_raises_file_not_found(workspace):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        prepare_folder(workspace, "nowhere")


def test_restored_files_match_archived_lines_byte_for_byte(spark, odd_dir, folder):
    captures.restore_captures(load(spark, odd_dir, "csv_lines"), folder / "raw")
    expected = defaultdict(bytes)
    for line in odd_tables.csv_lines():
        expected[line["dataset"], line["file_name"]] += (
            line["line_text"].encode() + b"\n"
        )
    restored = {
        tuple(
            unquote(partition_dir.split("=", 1)[1])
            for partition_dir in path.parts[-4:-2]
        ): path.read_bytes()
        for path in Path(folder.path).rglob("part-*")
    }
    assert restored == expected


def test_file_split_across_partitions_keeps_header_and_line_numbers(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    (tmp_path / "a+b c.csv").write_text(
        "Label,Line\n" + "".join(f"x,{n}\n" for n in range(2, 1000))
    )
    folder = Location(session, str(tmp_path))
    flows = captures.read_flow_files(folder, ["line"])
    assert sorted(flows.collect()) == [
        (tmp_path.name, "a+b c.csv", n, "x") for n in range(2, 1000)
    ]

    with cached(captures.scan_lines(session.read, folder)) as lines:
        assert lines.rdd.getNumPartitions() > 5
        _, numbered_lines = captures.numbered_data_lines(lines, ["line"])
        actual = sorted(numbered_lines.select("line_no", "line_text").collect())
    assert actual == [(n, f"x,{n}") for n in range(2, 1000)]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_prepare_table_is_idempotent(spark, workspace, odd_dir, file_format):
    prepared_df = prepare_table(
        workspace, "flows", load(spark, odd_dir, "raw_flows"), file_format
    )
    assert_same_rows(prepared_df.drop("gt"), run_sql(CLEAN_FLOWS, odd_dir), tolerance=0)
    expected = to_records(prepared_df)
    assert_same_rows(
        prepare_table(workspace, "flows", prepared_df, file_format),
        expected,
        tolerance=0,
    )


def test_exclude_labels_matches_literally_and_accepts_empty_list(spark):
    flows = spark.createDataFrame(
        [("a.c",), ("abc",), ("A.C",), (None,)], "label string"
    )
    assert {row.label for row in cleaning.exclude_labels(flows, ["a.c"]).collect()} == {
        "abc",
        "A.C",
        None,
    }
    assert cleaning.exclude_labels(flows, []).count() == 4


def test_class_ids_match_alphabetical_string_indexer(spark, small_dir):
    flows = labels.encode_labels(
        cleaning.clean_flows(load(spark, small_dir, "raw_flows"))
    )
    indexer = StringIndexer(
        inputCol="label", outputCol="indexed", stringOrderType="alphabetAsc"
    )
    assert indexer.fit(flows).transform(flows).where("gt != indexed").isEmpty()


def test_max_classes_limits_training_but_not_label_encoding(spark, cramped_spark):
    flows = cramped_spark.range(3000).withColumn("label", F.format_string("%05d", "id"))
    label_dictionary = labels.build_label_dictionary(flows)
    assert (
        labels.encode_labels(flows, label_dictionary).where("gt = id").count() == 3000
    )
    with pytest.raises(ValueError, match="labels"):
        labels.class_labels(label_dictionary)
    high_limit_session = spark.newSession()
    high_limit_session.conf.set(MAX_CLASSES, 3000)
    assert (
        len(
            labels.class_labels(
                high_limit_session.createDataFrame(label_dictionary.toArrow())
            )
        )
        == 3000
    )


@pytest.mark.parametrize("size", [1, 50, 110])
def test_working_sample_returns_first_n_clean_flows(spark, odd_dir, size):
    numbered_sql = f"SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS sample_no FROM ({CLEAN_FLOWS})"
    expected = run_sql(f"{numbered_sql} QUALIFY sample_no < {size}", odd_dir)
    assert_same_rows(
        take_working_sample(load(spark, odd_dir, "raw_flows"), size), expected
    )
