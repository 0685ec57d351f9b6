"""Tests that a restarted stream loads its checkpointed state without rebuilding it or losing rows."""

from pathlib import Path

from flowlens.schema import TABLE_SCHEMAS
from flowlens.session import local_table
from flowlens.sources.storage import Location
from flowlens.streaming.metrics import RunMetrics


def write_predictions(input_dir: Location, rows: list[tuple]) -> None:
    """Write (row ID, run ID, true class, predicted class) tuples to the stream's input directory."""
    scored_df = local_table(
        input_dir.spark, [(*row, None) for row in rows], TABLE_SCHEMAS["scored_rows"]
    )
    scored_df.write.parquet((input_dir / str(len(input_dir.children()))).path)


def list_state_files(job: RunMetrics) -> set[str]:
    files = Path(job.folder.path, "checkpoint", "state").rglob("*")
    return {file.name for file in files if file.suffix in (".zip", ".changelog")}


def test_one_shot_run_leaves_no_changelog_to_replay(folder):
    job = RunMetrics(folder / "job")
    input_dir = folder / "inbox"
    for row_id in range(2):
        write_predictions(input_dir, [(row_id, 1, 0, 0.0)])
        job.start(input_dir).awaitTermination()
    assert list_state_files(job) == {"1.zip", "2.zip"}


def test_duplicate_and_null_rows_count_once_across_one_shot_and_long_running_restarts(
    folder,
):
    job = RunMetrics(folder / "job")
    input_dir = folder / "inbox"
    first_batch = [
        (1, 1, 0, 0.0),
        (1, 1, 0, 0.0),
        (2, 1, None, 0.0),
        (3, 1, 0, None),
        (1, None, 1, 1.0),
    ]
    second_batch = [(None, 1, 1, 1.0), (4, 1, 0, 1.0)]
    third_batch = [(4, 1, 1, 0.0)]

    write_predictions(input_dir, first_batch)
    job.start(input_dir).awaitTermination()
    write_predictions(input_dir, first_batch + second_batch)
    query = job.start(input_dir, every="200 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert "2.changelog" in list_state_files(job)
    for rows in ([], first_batch + second_batch + third_batch):
        write_predictions(input_dir, rows)
        job.start(input_dir).awaitTermination()
    assert job.metrics.read().orderBy("run_id").collect() == [
        (None, 1, 1.0, 1.0, 0, 0),
        (1, 4, 0.5, 0.5, 1, 1),
    ]
