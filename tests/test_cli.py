"""End-to-end CLI tests, from a directory of CSV files to SQL on the released tables."""

import pytest

from forgeboard import cli
from forgeboard.registry import discover_queries
from forgeboard.schemas import COMMITS
from forgeboard.sources.exports import raw_path
from tests.support import collect_sorted, make_raw_df

COMMITS_HEADER = "sha,repo_full_name,author_date,committer_date\n"
RUN_DATE_ARGS = ("--run-date", "2024-04-14")


@pytest.fixture
def run(spark):
    return lambda *arguments: cli.main([str(argument) for argument in arguments], spark)


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    repositories_csv = (
        "full_name,archived,updated_at\na/one,false,2024-04-01 00:00:00\n"
    )
    (landing_dir / "raw_repositories_1.csv").write_text(repositories_csv)
    write_commit_csv(landing_dir, "first", "2024-04-05")
    return landing_dir


def write_commit_csv(landing_dir, sha, commit_date):
    record = f"{sha},a/one,{commit_date}T10:00:00Z,{commit_date}T10:00:00Z\n"
    (landing_dir / f"raw_commits_{sha}.csv").write_text(COMMITS_HEADER + record)


def test_warehouse_lifecycle_end_to_end(spark, run, landing, tmp_path, capsys):
    def get_released_commit_count():
        return spark.table("daily_gold.scoring_repositories").first().commits_30d

    warehouse = tmp_path / "warehouse"
    assert run("run", landing, warehouse, *RUN_DATE_ARGS) == 0
    run("release", warehouse, "--prefix", "daily_")

    write_commit_csv(landing, "second", "2024-04-10")
    write_commit_csv(landing, "late", "2024-04-01")
    run("load", landing, warehouse)
    assert "APPEND" in capsys.readouterr().out
    for command in ("build", "snapshot", "backfill", "compact"):
        assert run(command, warehouse, *RUN_DATE_ARGS) == 0
    assert get_released_commit_count() == 1
    run("release", warehouse, "--prefix", "daily_")
    assert get_released_commit_count() == 3

    statement = (
        "SELECT full_name FROM snapshots_snap_repositories WHERE valid_to IS NULL"
    )
    run("sql", warehouse, statement, "--output", tmp_path / "answer")
    assert collect_sorted(spark.read.parquet(str(tmp_path / "answer"))) == [("a/one",)]

    run("query", "recent_activity", warehouse, "--output", tmp_path / "recent")
    assert spark.read.parquet(str(tmp_path / "recent")).first().commits_30d == 3


def test_failing_data_tests_set_exit_code_unless_tolerated(run, tmp_path, awkward_dir):
    audit_args = ("test", tmp_path, "--bronze", awkward_dir)
    assert run(*audit_args, "--tolerate", "unique:*") == cli.TESTS_FAILED
    assert run(*audit_args, "--tolerate", "*:*", "--tolerate", "check_*") == 0


def test_offenders_command_prints_failing_rows(run, tmp_path, awkward_dir, capsys):
    run(
        "offenders",
        tmp_path,
        "unique:raw_repositories.full_name",
        "--bronze",
        awkward_dir,
    )
    assert "org0/repo0" in capsys.readouterr().out


def test_pattern_key_and_strategy_are_set_per_table(run, landing, tmp_path, capsys):
    warehouse = tmp_path / "warehouse"
    run("load", landing, warehouse)
    (landing / "fixes.csv").write_text("sha,repo_full_name\nfixed,a/one\n")
    options = {
        "--pattern": "fixes.csv",
        "--key": "repo_full_name",
        "--strategy": "upsert",
    }
    flags = [f"{flag}=raw_commits={value}" for flag, value in options.items()]
    capsys.readouterr()
    run("load", landing, warehouse, *flags)
    assert "|raw_commits|UPSERT|1|1|0|1|" in capsys.readouterr().out.replace(" ", "")


def test_watch_ingests_each_file_once(spark, run, landing, tmp_path):
    warehouse = tmp_path / "warehouse"
    run("watch", landing, warehouse)
    write_commit_csv(landing, "second", "2024-04-10")
    run("watch", landing, warehouse)
    run(
        "sql",
        warehouse,
        "SELECT sha FROM bronze_raw_commits",
        "--output",
        tmp_path / "answer",
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "answer"))) == [
        ("first",),
        ("second",),
    ]


@pytest.mark.parametrize(
    "command", [("query", "stg_commits"), ("stream", "new-commits")]
)
def test_output_option_writes_results_to_parquet(spark, run, tmp_path, command):
    make_raw_df(spark, COMMITS, [{"sha": "only"}]).write.parquet(
        raw_path(tmp_path, COMMITS)
    )
    state_args = [tmp_path / "state"] if command[0] == "stream" else []
    run(*command, tmp_path, *state_args, "--output", tmp_path / "answer")
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "answer")), "commit_sha"
    ) == [("only",)]


def test_query_accepts_date_override_only_if_supported(
    spark, run, awkward_dir, tmp_path
):
    run(
        "query",
        "recent_activity",
        awkward_dir,
        "--date=2030-01-01",
        f"--output={tmp_path}/late",
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/late").selectExpr("max(commits_30d)")
    ) == [(0,)]
    with pytest.raises(SystemExit, match="takes no date"):
        run("query", "stg_commits", awkward_dir, "--date=2030-01-01")


def test_refresh_writes_table_to_given_directory(run, empty_dir, tmp_path):
    assert run("refresh", "contributors", empty_dir, tmp_path) == 0
    assert (tmp_path / "dim_contributor").is_dir()


def test_lists_every_query_with_one_line_description(run, capsys):
    run("queries")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    "arguments",
    [
        ("query", "no_such_query", "data"),
        ("load", "landing", "warehouse", "--strategy", "raw_commits=merge"),
        ("load", "landing", "warehouse", "--pattern", "commits=*.csv"),
    ],
)
def test_rejects_invalid_arguments(run, arguments):
    with pytest.raises(SystemExit, match="2"):
        run(*arguments)
