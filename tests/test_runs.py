from pathlib import Path

import pytest

from keyloom import jobs
from keyloom.cli import main
from keyloom.config import ConfigError, IndexOptions, ProfileOptions, parse_config
from keyloom.plans.loads.catch_up import catch_up
from keyloom.sources.table import Table
from tests.support import (
    assert_matches_sql,
    to_multiset,
    read_published,
    stop_before_publishing,
)
from tests.tables import DAY

PATH_CONFIG = "source = in\noutput = out\n"


@pytest.fixture
def config(tmp_path, small_data, out):
    def write_config(settings: str) -> str:
        path = tmp_path / "run.conf"
        path.write_text(f"source = {small_data}\noutput = {out}\n{settings}")
        return str(path)

    return write_config


def list_outputs(out: str) -> set[str]:
    return {path.name for path in Path(out).glob("*")}


@pytest.mark.parametrize(
    "value, is_on",
    [("true", True), ("TRUE", True), ("yes", False), ("1", False), ("", False)],
)
def test_flag_is_enabled_only_when_set_to_true(value, is_on):
    parsed = parse_config(f"{PATH_CONFIG}index.enabled = {value}")
    assert (parsed.index is not None, parsed.profile) == (is_on, None)


def test_example_config_matches_defaults():
    parsed = parse_config((Path(__file__).parents[1] / "example.conf").read_text())
    assert (parsed.index, parsed.profile) == (IndexOptions(), ProfileOptions())
    assert parsed.source.tables["raw_profile"] == "catalog:history.personal_records"


@pytest.mark.parametrize(
    "text",
    [
        "",
        "# only a comment",
        "source = in",
        f"{PATH_CONFIG}index.enable = true",
        f"{PATH_CONFIG}no equals sign",
        f"{PATH_CONFIG}index.batch_size = 0",
        f"{PATH_CONFIG}index.batch_size = ten",
        f"{PATH_CONFIG}index.id_basis = name",
    ],
)
def test_invalid_config_is_rejected(text):
    with pytest.raises(ConfigError):
        parse_config(text)


def test_invalid_arguments_or_empty_config_write_no_output(
    spark, config, out, tmp_path
):
    path = config("index.enabled = true")
    for args in (
        ["daily", path],
        ["daily", "2018-05-28", path],
        ["daily", DAY, path, "more"],
        ["backfill"],
    ):
        with pytest.raises(SystemExit) as exc_info:
            main(args)
        assert exc_info.value.code == 2
    (tmp_path / "empty.conf").touch()
    assert main(["daily", DAY, str(tmp_path / "empty.conf")]) == 2
    assert main(["daily", DAY, str(tmp_path / "missing.conf")]) == 2
    assert main(["daily", DAY, config("")]) == 0
    assert list_outputs(out) == set()


def test_backfill_command_ignores_date_argument(spark, config, small_data, out):
    assert main(["backfill", "19700101", config("profile.enabled = true")]) == 0
    assert "index_store" not in list_outputs(out)
    cells_df = read_published(spark, out, "cell_store")
    assert_matches_sql(
        cells_df.filter("family = 's_profile'"), jobs.backfill_profile_load, small_data
    )
    assert_matches_sql(
        cells_df.filter("family = 's_vid'"), jobs.backfill_account_load, small_data
    )


def test_job_command_runs_named_job_with_parameters(spark, small_data, out, tmp_path):
    path_args = ["--source", small_data, "--out", out]
    assert main(["job", "hot_keys", *path_args, "--set", "count=2"]) == 0
    assert read_published(spark, out, "hot_keys").count() == 8
    assert main(["job", "hot_keys", *path_args, "--set", "colour=2"]) == 2
    assert main(["job", "masked_profile_export", *path_args]) == 2
    (tmp_path / "secret").write_text("demo:\n")
    assert (
        main(
            [
                "job",
                "masked_profile_export",
                *path_args,
                "--set",
                f"secret=@{tmp_path / 'secret'}",
            ]
        )
        == 0
    )
    assert_matches_sql(
        read_published(spark, out, "masked_profiles"),
        jobs.masked_profile_export,
        small_data,
    )


def test_job_command_does_not_default_to_sample_day(spark, small_data, out):
    command = ["job", "index_retention", "--source", small_data, "--out", out]
    assert main(command) == main([*command, "--set", "day=20180230"]) == 2
    assert list_outputs(out) == set()


def test_list_command_prints_jobs_and_parameters(capsys):
    assert main(["list"]) == main(["list", "hot_keys"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert set(jobs.__all__) < set(lines) and "--set count=... (default 20)" in lines


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in jobs.__all__ if f"`{name}`" not in readme] == []


def test_restarted_backfill_matches_uninterrupted_run(spark, small_data, out):
    with stop_before_publishing("cell_store", after=1):
        jobs.backfill_run(spark, small_data, out)
    jobs.backfill_run(spark, small_data, out)
    assert_matches_sql(
        read_published(spark, out, "index_store"), jobs.backfill_index_load, small_data
    )
    expected = to_multiset(jobs.backfill_profile_load(spark, small_data)) + to_multiset(
        jobs.backfill_account_load(spark, small_data)
    )
    assert to_multiset(read_published(spark, out, "cell_store")) == expected


def test_catch_up_skips_completed_days_and_reruns_incomplete_day(
    spark, small_data, out
):
    assert (
        main(
            [
                "catch-up",
                "--devices-only",
                "--source",
                small_data,
                "--out",
                out,
                "--max-days",
                "2",
            ]
        )
        == 0
    )
    assert Table(spark, f"{out}/device_profiles").loads() == {
        "daily-20180521",
        "daily-20180522",
    }
    with stop_before_publishing("device_profiles", after=1):
        catch_up(spark, small_data, out)
    assert (
        read_published(spark, out, "device_profiles").agg({"day": "max"}).first()[0]
        == "20180523"
    )
    assert catch_up(spark, small_data, out)[0] == "20180524"
    assert catch_up(spark, small_data, out) == []
    profiles_df = read_published(spark, out, "device_profiles").select(
        "row_key", "qualifier", "value", "day", "ts"
    )
    assert_matches_sql(profiles_df, jobs.daily_catch_up_restart, small_data)
