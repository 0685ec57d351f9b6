from pathlib import Path

import pytest

from flowlens import cli

RUN_ID = "29-02-2024-1200"


def test_cli_runs_end_to_end_on_custom_schema(spark, workspace, capsys):
    raw_dir = Path(workspace.raw.path) / "lab"
    raw_dir.mkdir(parents=True)
    lines = [
        f"f{n},{n % 2 * 1000 + n},{n % 2 + 0.5},{'Scan' if n % 2 else 'BENIGN'}"
        for n in range(80)
    ]
    (raw_dir / "monday.csv").write_text(
        "\n".join(["Flow ID, Avg. Size,Bytes/s, Label", *lines])
    )

    def run_cli(*args: str) -> str:
        cli.main([workspace.root.path, *args], spark)
        return capsys.readouterr().out

    with pytest.raises(SystemExit, match="--all-columns"):
        run_cli("prepare", "lab")
    assert not (workspace.root / "processed").exists()
    assert "Scan" in run_cli("prepare", "lab", "--all-columns")
    options = ["--trees", "3", "--depth", "2", "--classes", "Scan", "--run-id", RUN_ID]
    assert f"model: lab-{RUN_ID}" in run_cli("experiment", "lab", *options)
    assert workspace.load_model(f"lab-{RUN_ID}").features == ("avg_size", "bytes_s")
    assert "|1.0 " in run_cli("rescore", f"lab-{RUN_ID}")
    assert "base_value" in run_cli("explain", "lab", "--sample", "50")
    assert workspace.read_report("lab", "explanations").count() == 50
