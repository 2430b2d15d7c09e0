import json

import pytest

from tests.builders import make_training_rows
from wardflow.cli import main


@pytest.fixture
def run(spark, data_root):
    return lambda *args: main([*map(str, args), "--data", str(data_root / "sf0.001")])


@pytest.fixture
def delivery(tmp_path):
    """Create a synthetic delivery whose manifest lists a valid, a non-UTF-8 and a missing file."""
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()
    lines = [f"{label},{text}" for label, text in make_training_rows(120)]
    (delivery_dir / "week 1.csv").write_text(
        "\n".join(["condition_label,medical_abstract", *lines])
    )
    (delivery_dir / "latin.csv").write_bytes(
        b"condition_label,medical_abstract\n1,caf\xe9"
    )
    row_counts = {"week 1.csv": 120, "latin.csv": 1, "lost.csv": 1}
    manifest = (
        dict(file_name=f, file_kind="train", expected_rows=n)
        for f, n in row_counts.items()
    )
    (delivery_dir / "announced.json").write_text("\n".join(map(json.dumps, manifest)))
    return delivery_dir


def test_lists_queries_and_writes_query_output(run, root, capsys):
    assert main(["list"]) == 0
    assert "error_counts" in capsys.readouterr().out
    assert run("query", "error_counts", "--out", (root / "errors").path) == 0
    assert (root / "errors").read().columns == ["error_kind", "n_errors"]


def test_follow_logs_once_processes_backlog_and_exits(
    spark, data_root, tmp_path, capsys
):
    log_path = data_root / "sf0.001" / "prediction_log.parquet"
    assert (
        main(
            [
                "follow-logs",
                "mix",
                "--source",
                str(log_path),
                "--out",
                str(tmp_path),
                "--once",
            ]
        )
        == 0
    )
    assert "urgent" in capsys.readouterr().out
