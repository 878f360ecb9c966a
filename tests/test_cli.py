import random
from dataclasses import replace
from pathlib import Path

import pytest

from riskloom.cli import main, parse_command
from riskloom.sources.tables import TRAINING_ROWS
from tests.builders import make_training_examples


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        parse_command(["--help"])
    assert "enrich-payments" in capsys.readouterr().out


def test_rejected_rollback_is_logged_without_traceback(work, caplog):
    assert main(["roll-back-model", "--registry", work / "registry"]) == 1
    assert "no earlier production version" in caplog.text


def test_failed_quality_gate_writes_summary_and_exits_nonzero(work):
    rng = random.Random(8)
    random_labels_path = work.add(
        TRAINING_ROWS,
        [
            {**row, "is_fraud": int(rng.random() < 0.1)}
            for row in make_training_examples(500)
        ],
    )
    assert (
        main(
            [
                "run-quality-gate",
                "--examples",
                random_labels_path,
                "--artifacts",
                work / "gate",
            ]
        )
        == 1
    )
    assert "| passed | False |" in Path(work / "gate/run=0/summary.md").read_text()
