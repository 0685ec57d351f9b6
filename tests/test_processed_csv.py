from flowlens.operators.cleaning import with_row_id
from flowlens.plans.experiment import load_processed
from flowlens.plans.prepare import prepare_table
from tests.support import assert_same_rows, to_records


def test_loaded_csv_flows_are_backed_by_parquet(spark, workspace):
    raw_df = spark.range(50).selectExpr(
        "sin(id) AS `Avg. Size`", "string(id % 3) AS label"
    )
    prepared_df = prepare_table(workspace, "lab", raw_df, "csv")
    flows, labels = load_processed(workspace, "lab")
    assert labels == ("0", "1", "2") and {
        file.rpartition(".")[2] for file in flows.inputFiles()
    } == {"parquet"}
    assert_same_rows(flows, to_records(with_row_id(prepared_df)), tolerance=0)
