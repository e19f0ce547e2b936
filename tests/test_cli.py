"""End-to-end CLI tests, from option parsing to output tables."""

import pytest

from postledger import cli
from postledger.commands import COMMANDS
from postledger.jobs import folder_jobs
from postledger.statements import load_statement
from tests.support.builders import at
from tests.support.results import assert_same_rows, sql


@pytest.fixture
def run(spark, monkeypatch, awkward_dir, tmp_path):
    """Return a CLI runner that expands ``{data}`` and ``{out}`` to the input and output paths."""
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda command: cli.main(
        command.format(data=awkward_dir, out=tmp_path).split()
    )


def test_every_command_has_help(capsys):
    for function in (*COMMANDS, *folder_jobs().values()):
        with pytest.raises(SystemExit, match="0"):
            cli.main([function.__name__.replace("_", "-"), "--help"])
        assert "options:" in capsys.readouterr().out


def test_timestamps_without_offset_default_to_utc():
    assert cli.instant("2024-06-08T15:00") == cli.instant("2024-06-09T00:00+09:00")
    assert cli.instant("2024-06-08T15:00Z") == at("2024-06-08 15:00")


def test_report_uses_settings_from_cli_options(spark, run, awkward_dir, tmp_path):
    run(
        "campaign-grid --data-dir {data} --as-of 2024-05-28T12:00 --zone UTC --output {out}/grid"
    )
    expected = sql(
        awkward_dir, load_statement("campaign_grid").replace("Asia/Tokyo", "UTC")
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/grid"), expected)


def test_all_commands_run_end_to_end(spark, run, tmp_path):
    webhook_args = "--deliveries {data}/webhook_deliveries.parquet --keys {data}/webhook_keys.parquet"
    raw_args = "--raw {out}/raw"
    daily_args = "--daily {out}/daily"
    erasure_args = "--before 2024-06-10 --requests {data}/erasure_requests.parquet"
    source_args = "--source {data}/mail_batches.parquet"
    date_args = "--first-day 2024-06-03 --last-day 2024-06-04"
    steps = [
        (f"stream --into raw {source_args}", "--table raw --progress landing"),
        (f"ingest {webhook_args}", "--raw landed --rejected rejected"),
        (
            f"build-daily --job lastday --run-time 2024-06-08T08:00 {raw_args}",
            "--daily daily",
        ),
        (
            f"replay-builds --runs {{data}}/build_runs.parquet {raw_args} {daily_args}",
            "--progress runs",
        ),
        (f"backfill {date_args} {raw_args} {daily_args}", "--progress backfill"),
        (f"merge {raw_args} {daily_args}", "--output merged"),
        (
            f"add-columns --columns ip:ip list_id:asm_group_id:bigint {raw_args}",
            "--daily daily",
        ),
        (f"retire --first-day 2024-06-01 {daily_args}", "--archive archive"),
        (f"compact {raw_args} --live-from 2024-06-07", "--destination compacted"),
        (
            f"list-events --run-time 2024-06-08T15:00 {raw_args} --test-addresses a@x",
            "--output listing",
        ),
        (
            f"write-reports --as-of now --lookback-days 9999 {daily_args}",
            "--folder reports",
        ),
        (
            f"run-chain --as-of 2024-06-09T09:00 --first-day 2024-06-07 {webhook_args}",
            "--folder chain",
        ),
        (f"advance-totals --last-day 2024-06-09 {daily_args}", "--totals totals"),
        (f"load-statuses {daily_args}", "--table statuses"),
        (f"update-statuses {raw_args}", "--table statuses"),
        (f"load-suppressions {daily_args} --buckets 2", "--table suppressions"),
        (f"update-suppressions {raw_args}", "--table suppressions"),
        (f"erase-daily {erasure_args} {daily_args}", "--receipts receipts"),
        (
            f"erase-raw {erasure_args} {raw_args}",
            "--cleaned cleaned --unreadable unreadable",
        ),
        (f"export-shards {daily_args}", "--folder shards"),
        (
            "write-shard-reports --as-of 2024-06-11 --exported {out}/shards",
            "--folder from-shards",
        ),
        (f"export-pseudonymous {daily_args}", "--folder export"),
    ]
    assert len(steps) == len(COMMANDS)
    for command, output_args in steps:
        options, names = output_args.split()[::2], output_args.split()[1::2]
        run(
            " ".join(
                [
                    command,
                    *(f"{o} {{out}}/{n}" for o, n in zip(options, names, strict=True)),
                ]
            )
        )
        assert all(any((tmp_path / name).iterdir()) for name in names), command

    events = spark.read.parquet(f"{tmp_path}/daily")
    assert (
        events.count() > 500 and events.filter("email = 'ann@mail.example'").isEmpty()
    )
