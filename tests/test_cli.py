"""Tests for the command-line interface."""

import pytest

from idcohort import Store
from idcohort.cli import COMMANDS, main
from idcohort.dataset import COHORT_SCHEMA
from idcohort.reports.queries import turnover
from tests.helpers import row_counts, sept


@pytest.fixture
def stores(spark, frame, tmp_path):
    rows = [(did, "a", sept(day)) for did in ("x", "handset") for day in (10, 18)]
    Store(spark, f"{tmp_path}/events").write(frame(rows))
    return [
        f"--event-path={tmp_path}/events",
        "--src=a",
        f"--cohort-path={tmp_path}/cohorts",
    ]


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0
    assert f"usage: idcohort {command}" in capsys.readouterr().out


def test_weekly_then_daily(spark, frame, stores, tmp_path, capsys):
    frame([("handset",)], "did string").write.parquet(f"{tmp_path}/excluded")
    record_store = Store(spark, f"{tmp_path}/records")
    weekly_args = [
        "--window=2018-09-09..2018-09-15",
        "--fraction=1",
        f"--excluded={tmp_path}/excluded",
    ]
    main(["weekly", *stores, *weekly_args])
    daily_args = [
        f"--record-path={record_store.path}",
        "--cohort-date=2018-09-15",
        "--days=2018-09-18",
    ]
    main(["daily", *stores, *daily_args])
    assert capsys.readouterr().out.split() == ["1", "1"]
    assert row_counts(record_store.read(COHORT_SCHEMA)) == {("x", "a", sept(18)): 1}


@pytest.mark.parametrize(
    "options, message",
    [
        (["--window=2018-09-15..2018-09-09"], "reversed"),
        (["--window=2018-09-15", "--fraction=5"], "from 0 to 1"),
    ],
)
def test_invalid_options_exit_with_error_message(
    stores, tmp_path, capsys, options, message
):
    with pytest.raises(SystemExit) as exc_info:
        main(["weekly", *stores, *options])
    assert exc_info.value.code == 2 and message in capsys.readouterr().err
    assert not (tmp_path / "cohorts").exists()


def test_query_writes_full_result(spark, tables, tmp_path):
    main(
        [
            "query",
            "--name=reports.turnover",
            f"--tables={tables}",
            f"--output={tmp_path}/out",
        ]
    )
    assert row_counts(spark.read.parquet(f"{tmp_path}/out")) == row_counts(
        turnover(spark, tables)
    )


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "output, message", [([], "--output"), (["--output=."], "exists already")]
)
def test_job_fails_fast_if_output_is_omitted_or_exists(
    tables, tmp_path, capsys, output, message
):
    path_args = [
        f"--event-path={tables}/device_events.parquet",
        f"--cohort-path={tmp_path}/cohorts",
    ]
    with pytest.raises(SystemExit) as exc_info:
        main(
            [
                "weekly-requests",
                *path_args,
                f"--requests={tables}/weekly_requests.parquet",
                *output,
            ]
        )
    assert exc_info.value.code == 2 and message in capsys.readouterr().err
    assert not (tmp_path / "cohorts").exists()
