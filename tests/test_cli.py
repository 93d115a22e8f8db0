from datetime import date

import pytest

from holdfast import cli
from holdfast.learning.families import DECISION_TREE
from holdfast.plans import datasets_sql
from holdfast.sources.workspace import Workspace
from tests.support import assert_matches_sql


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for name in cli.find_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("words", "expected"),
    [
        (
            "model_dataset d --cutoff 2017-01-31",
            {"cutoff": date(2017, 1, 31), "window_days": 30},
        ),
        ("encoded_features d --strict --work-dir w", {"strict": True, "work_dir": "w"}),
        (
            "downsampled_train d --encodings onehot",
            {"encodings": ["onehot"], "fraction": 0.3},
        ),
        ("tuned_model_search d", {"draws": 50}),
        (
            "auto_model_selection d --lineup decision_tree",
            {"lineup": [DECISION_TREE], "draws": 10},
        ),
        ('random_forest d --settings {"trees":5}', {"settings": {"trees": 5}}),
    ],
)
def test_options_are_parsed_as_job_parameter_types(words, expected):
    options = vars(cli.build_parser().parse_args(words.split()))
    assert {name: options[name] for name in expected} == expected


def test_job_runs_and_writes_result(spark, tiny_dir, work_dir, tmp_path):
    result_path = str(tmp_path / "result")
    assert (
        cli.main(
            ["model_dataset", tiny_dir, "--work-dir", work_dir, "--result", result_path]
        )
        == 0
    )
    assert Workspace(spark, work_dir).has("model_dataset")
    assert_matches_sql(
        spark.read.parquet(result_path), tiny_dir, datasets_sql.MODELLING_TABLE
    )


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    assert cli.main(["holdout_split", str(tmp_path)]) == 1
    assert "holds none of churn_labels.parquet" in capsys.readouterr().err
