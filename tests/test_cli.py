"""Test the CLI end to end, from publishing readings to showing monitor status."""

import pytest

from dewline import cli
from tests.builders import rule_file


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda local_cores: spark)


def test_status_shows_alerts_from_synthetic_readings(tmp_path, capsys):
    feed_args = ["--feeds", f"{tmp_path}/feeds"]
    state_args = ["--state", f"{tmp_path}/state"]
    rule_args = ["--rules", rule_file(tmp_path, "1,,,0,10,hot,Far too warm")]
    job_args = [
        "--jobs",
        "reading-alerts",
        "monitor",
        "--trigger-seconds",
        "1",
        "--until-idle",
    ]
    assert (
        cli.main(
            [
                "publish",
                *feed_args,
                "--site",
                "mill",
                "--count",
                "40",
                "--sensor-id",
                "1234",
            ]
        )
        == 0
    )
    assert (
        cli.main(
            ["alert", *feed_args, *state_args, *rule_args, *job_args, "--max-rows", "2"]
        )
        == 0
    )
    assert cli.main(["status", *state_args, "--site", "mill"]) == 0
    output = capsys.readouterr().out.replace(" ", "")
    assert "|mill|40|40|0|0|1|" in output
    assert (
        output.count("|mill|1234|") == 4 and output.count("|0.0-10.0|Fartoowarm|") == 2
    )
    assert cli.main(["status", *state_args, "--rows", "1"]) == 0
    assert capsys.readouterr().out.replace(" ", "").count("|mill|1234|") == 2


def test_lists_queries_and_writes_query_output(spark, awkward_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "window_means: Each site's mean" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "query",
                "window_means",
                "--data",
                awkward_dir,
                "--output",
                f"{tmp_path}/means",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/means").count() > 0


def test_exits_with_error_without_feeds_or_broker(monkeypatch, capsys):
    monkeypatch.delenv("DEWLINE_KAFKA_SERVERS", raising=False)
    with pytest.raises(SystemExit):
        cli.main(["publish", "--site", "mill", "--count", "1"])
    assert "DEWLINE_KAFKA_SERVERS" in capsys.readouterr().err
