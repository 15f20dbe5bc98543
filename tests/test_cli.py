import pytest

from spark_valuation import cli


def test_list_prints_description_for_every_job(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.discover_jobs())
    assert all(line.endswith((".", "?")) for line in lines)


def test_run_prints_and_writes_result(small_dir, output, capsys):
    cli.main(
        [
            "run",
            "conform_holdout_month",
            small_dir,
            "--output",
            output.root,
            "--show",
            "2",
        ]
    )
    assert "absent_columns" in capsys.readouterr().out
    assert (
        output.read("results/conform_holdout_month").count()
        == output.read("holdout").count()
        > 0
    )


def test_run_rejects_unknown_job(small_dir):
    with pytest.raises(SystemExit):
        cli.main(["run", "history_and_districts", small_dir])
