import pytest

from slatewise import cli
from slatewise.sources.versions import read_published


def test_lists_all_jobs_with_descriptions(capsys):
    cli.main([])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_runs_job_with_options_and_writes_result(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)
    options = [
        "--set",
        "thresholds=3",
        "--set",
        'payoffs={"tn": 2, "fp": 2, "fn": 2, "tp": 2}',
    ]
    cli.main(
        ["eval_profit_curve", "--data", tiny_dir, "--output", str(tmp_path), *options]
    )
    curve = read_published(spark, f"{tmp_path}/results/eval_profit_curve").collect()
    assert {(row.threshold, row.profit) for row in curve} == {
        (0.0, 2.0),
        (0.5, 2.0),
        (1.0, 2.0),
    }


def test_rejects_unknown_option(tiny_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["risk_dashboard", "--data", tiny_dir, "--set", "colour=red"])
    assert "it has as_of" in capsys.readouterr().err
