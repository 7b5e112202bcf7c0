"""Test the CLI end to end."""

import pytest

from tests.builders import Inbox, make_payment
from tests.compare import assert_rows_equal
from tillwatch.cli import COMMANDS, main
from tillwatch.sources.tables import Table

pytestmark = pytest.mark.usefixtures("spark")


def test_every_command_has_help(capsys):
    for name in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert f"tillwatch {name}" in capsys.readouterr().out


def test_pipeline_emits_fraud_alert_from_published_payments(
    spark, tmp_path, lake, capsys
):
    inbox = Inbox(spark, tmp_path).deliver(
        [
            make_payment(1, is_fraud=True),
            make_payment(2, 1_200),
            make_payment(3, amount=None),
        ]
    )
    log_path = str(tmp_path / "log")
    alerts_path = str(tmp_path / "alerts")
    main(["publish", str(inbox.folder), log_path, "--topic", "web"])
    main(["stream-lake", log_path, lake.base, "--topic", "web"])
    main(["stream-fraud", lake.base, "--alerts", alerts_path])
    main(["health", log_path, lake.base])
    assert_rows_equal(
        Table(alerts_path).read(spark).select("transaction_id", "risk_level"),
        [("t1", "HIGH")],
    )
    assert_rows_equal(lake.metrics("gold").read(spark).select("fraud_rate"), [(100.0,)])
    assert "|fraud_detection|2 " in capsys.readouterr().out


def test_tune_uses_non_label_csv_columns_as_features(tmp_path, capsys):
    samples_path = tmp_path / "samples.csv"
    samples_path.write_text(
        "size,is_fraud,is_new\nn/a,0,True\n" + "0,False,False\n1,True,False\n" * 25
    )
    search_space_args = [
        "--forest-grid",
        '{"trees": [3]}',
        "--boosting-space",
        '{"trees": [2]}',
    ]
    main(["tune", str(samples_path), str(tmp_path / "models"), *search_space_args])
    assert '|{"trees": 2}|1.0  |50 ' in capsys.readouterr().out


def test_query_writes_output_table_and_rejects_unknown_name(spark, tmp_path, tiny_data):
    main(["query", "data_quality_checks", tiny_data, "--output", str(tmp_path)])
    assert Table(str(tmp_path)).read(spark).count() == 13
    with pytest.raises(SystemExit, match="unknown query"):
        main(["query", "nothing", tiny_data])
