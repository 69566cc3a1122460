"""End-to-end CLI tests, from synthetic data generation to service monitoring."""

import json

from swipewatch.cli import main
from swipewatch.sources.channels import MessageFolder
from swipewatch.sources.stored import StoredTable
from swipewatch.sources.tables import get_table_path
from tests.support import make_csv_text


def test_commands_run_end_to_end(spark, data_dir, tmp_path, capsys):
    def run_cli(command):
        assert main(command.replace("@", f"{tmp_path}/").split()) == 0
        return json.loads(capsys.readouterr().out or "null")

    (tmp_path / "settings.toml").write_text("[random_forest]\ntrees = 3\ndepth = 2\n")
    run_cli("synthesize @data --rows 500 --frauds 20")
    assert run_cli("validate @data")["fraud_rate"] == 0.04
    retrain_result = run_cli("retrain @data @run @registry --settings @settings.toml")
    assert (
        retrain_result["promoted"]
        and run_cli("model-info @run/model")["model_type"]
        == retrain_result["selected_model"]
    )

    assert run_cli("publish @data @messages --limit 30") == {"published": 30}
    run_cli("score @messages @scored @dead @run/model @checkpoint --until-idle")
    assert MessageFolder(f"{tmp_path}/scored").read(spark).count() == 30
    assert run_cli("redrive @dead @run/model @recovered") == {}

    requests_path = get_table_path(data_dir, "api_requests")
    status_counts = run_cli(f"answer {requests_path} @run/model @log")
    run_cli(f"monitor {requests_path} @run/model @run/baseline @service --until-idle")
    counters_df = (
        StoredTable(spark, tmp_path / "service/metrics")
        .read()
        .filter("metric = 'requests_total'")
    )
    assert {
        row.metric_label: row.metric_value for row in counters_df.collect()
    } == status_counts | {"model_missing": 0}
    assert run_cli("dashboard @log @dashboard")["intervals"] > 0


def test_invalid_input_and_missing_model_exit_with_error_message(
    spark, tmp_path, capsys
):
    (tmp_path / "data.csv").write_text(make_csv_text({"Amount": "-1"}))
    assert main(["validate", str(tmp_path)]) == main(["model-info", str(tmp_path)]) == 1
    assert capsys.readouterr().err.splitlines() == [
        "Amount must be non-negative.",
        f"No model bundle at {tmp_path}",
    ]
