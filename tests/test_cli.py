import json
import shlex

import pytest

from roomtide.cli import build_parser, main
from roomtide.schemas import STORED_SCHEMA
from roomtide.sources.addresses import Addresses
from tests.compare import assert_same_rows
from tests.samples import at, make_df, messages, to_json


@pytest.fixture
def roomtide(spark, tmp_path):
    """Return a CLI runner that expands @ to a temporary directory containing synthetic input."""
    payloads = [
        to_json(co2=1200),
        to_json(timestamp=at(hours=2), co2=1600),
        to_json(timestamp=1789430400),
    ]
    messages(spark, payloads).write.parquet(str(tmp_path / "messages"))
    readings = [
        (1, at(), 30.0, 50.0, 500, at()),
        (1, at(hours=2), 20.0, 50.0, 500, at(hours=2)),
    ]
    make_df(spark, readings, STORED_SCHEMA).write.parquet(str(tmp_path / "readings"))
    return lambda command: main(shlex.split(command.replace("@", f"{tmp_path}/")))


@pytest.fixture
def count(spark, tmp_path):
    return lambda name: Addresses(spark).table(str(tmp_path / name)).read().count()


def test_application_writes_all_outputs_with_custom_rules(
    roomtide, count, tmp_path, capsys
):
    alert_rule = {"reason": "stuffy", "measure": "co2", "side": "above", "limit": 1000}
    (tmp_path / "site.json").write_text(json.dumps({"rules": {"alerts": [alert_rule]}}))
    roomtide(
        "application --source @messages --cleaned @cleaned --dead-letters @dead"
        " --alerts-table @alerts --alerts-topic @alerts-out --metrics-table @metrics"
        " --metrics-topic @metrics-out --checkpoint @position --drain --config @site.json"
    )
    assert count("dead") == 1
    for name in ("cleaned", "alerts", "alerts-out", "metrics", "metrics-out"):
        assert count(name) == 2

    roomtide("dashboard --panel alerts --table @alerts")
    assert capsys.readouterr().out.count("stuffy") == 2
    roomtide("dashboard --panel latest --table @metrics --sensor 1")
    assert "1600" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line, rows",
    [
        ("clean --source @messages --cleaned @out --dead-letters @side", 2),
        ("clean-typed --source @messages --cleaned @out", 2),
        ("alert --source @messages --table @out --topic @side", 1),
        ("curate --source @messages --table @out --topic @side", 3),
        (
            "curate-continuous --source @messages --table @out --topic @side --set-aside @late",
            2,
        ),
        ("dedup --source @messages --topic @out", 2),
        ("notify --source @messages --topic @out", 1),
        ("monitor --kind incidents --source @readings --output @out", 1),
        ("monitor --kind sensor-status --source @messages --output @out", 1),
    ],
)
def test_streaming_commands(roomtide, count, line, rows):
    roomtide(f"{line} --checkpoint @position --drain")
    assert count("out") == rows


@pytest.mark.parametrize(
    "line, output, rows",
    [
        ("clean-rows --source @readings --output @out --quarantine @side", "out", 2),
        ("explain-rejects --source @messages --output @out", "out", 1),
        (
            "recover-rejects --source @messages --cleaned @out --journal @log --quarantine @side",
            "out",
            1,
        ),
        ("rebuild-alerts --source @readings --output @out", "out", 1),
        ("rebuild-metrics --source @readings --output @out", "out", 2),
        ("load-metrics --source @readings --output @out", "out/metrics", 2),
        ("republish --source @readings --topic @out", "out", 2),
        ("adopt-history --source @readings --output @out", "out", 2),
        (
            'legacy-append-readings --source @readings --target @out --columns \'{"co2": "ppm"}\'',
            "out",
            2,
        ),
        ("legacy-append-alerts --source @readings --target @out", "out", 1),
        ("legacy-append-averages --source @readings --target @out", "out", 2),
        ("legacy-upsert-averages --source @readings --output @out", "out", 2),
        (
            "legacy-migrate --source @readings --history @readings --report @out --quarantine @bad",
            "out",
            2,
        ),
    ],
)
def test_batch_commands(roomtide, count, line, output, rows):
    roomtide(line)
    assert count(output) == rows


def test_backfilled_history_supports_upsert_and_rollup(roomtide, count, capsys):
    roomtide("backfill --source @messages --output @history --quarantine @rejects")
    roomtide(
        "upsert-readings --source @messages --history @history --quarantine @keyless"
    )
    roomtide(
        "roll-up --history @history --hourly @hourly --cutoff 2026-09-15T03:00+02:00"
    )
    assert [count(name) for name in ("history", "hourly", "rejects", "keyless")] == [
        1,
        1,
        1,
        1,
    ]
    roomtide("unused-folders --table @history")
    assert len(capsys.readouterr().out.splitlines()) == 2


def test_table_supports_streaming_rebuild_and_dashboard_refresh(
    spark, roomtide, count, tmp_path
):
    def run_streaming_jobs():
        for job in ("alert", "curate"):
            outputs = f"--table @{job} --topic @{job}-out --checkpoint @{job}-position"
            roomtide(f"{job} --source @messages {outputs} --drain")

    run_streaming_jobs()
    for _ in range(2):
        roomtide("rebuild-alerts --source @readings --output @alert")
        roomtide("rebuild-metrics --source @readings --output @curate")
    new_messages = messages(
        spark, [to_json(timestamp=at(hours=5), humidity=70.0)], first_id=9
    )
    new_messages.write.mode("append").parquet(str(tmp_path / "messages"))
    run_streaming_jobs()

    assert spark.read.parquet(str(tmp_path / "curate")).count() == count("curate") == 3
    roomtide("refresh-dashboard --alerts @alert --metrics @curate --output @out")
    panels = spark.read.parquet(str(tmp_path / "out")).filter(
        "panel IN ('alerts', 'gauges')"
    )
    assert_same_rows(
        panels.select("timestamp", "alert_reason"),
        [
            (at(), "temperature too high"),
            (at(hours=5), "humidity too high"),
            (at(hours=5), None),
        ],
    )


def test_monitor_rejects_versioned_source_table(roomtide):
    roomtide("adopt-history --source @readings --output @history")
    with pytest.raises(ValueError, match="versioned"):
        roomtide(
            "monitor --kind incidents --source @history --output @a --checkpoint @b --drain"
        )


def test_plan_accepts_only_supported_parameters(roomtide, count, odd_data):
    roomtide(f"plan --name latest_reading --data {odd_data} --sensor 9 --output @out")
    assert count("out") == 1
    with pytest.raises(SystemExit, match="takes no cutoff"):
        roomtide(f"plan --name latest_reading --data {odd_data} --cutoff 2026-09-15")


def test_plan_applies_custom_rules(spark, roomtide, odd_data, tmp_path):
    alert_rule = {
        "reason": "warm",
        "measure": "temperature",
        "side": "above",
        "limit": 24.5,
    }
    (tmp_path / "site.json").write_text(json.dumps({"rules": {"alerts": [alert_rule]}}))
    roomtide(
        f"plan --name alert_limit_sweep --data {odd_data} --config @site.json --output @out"
    )
    thresholds = spark.read.parquet(str(tmp_path / "out")).select(
        "alert_reason", "limit_value"
    )
    assert sorted(thresholds.collect()) == [("warm", 21.5 + step) for step in range(7)]


def test_help_lists_commands():
    assert "curate-continuous" in build_parser().format_help()
