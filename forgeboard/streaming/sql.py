"""Reference SQL (DuckDB dialect) for the expected final result of each stream, used in tests."""

from __future__ import annotations

from forgeboard.models import sql as models
from forgeboard.reports.sql import APPLIED_COMMITS
from forgeboard.schemas import ACTIVITY_SOURCES, COMMITS, REPOSITORIES, SOURCES
from forgeboard.sources.sql import valid_records_sql

STREAM_CSV_INGEST = " UNION ALL ".join(
    f"""SELECT file_name, '{source.name}' AS table_name, count(*) AS row_count,
               max({source.changed_at}) AS latest_time
        FROM ({valid_records_sql(source)}) GROUP BY file_name""" for source in SOURCES
)

_FIRST_ARRIVALS = f"""
SELECT * FROM raw_commits
QUALIFY row_number() OVER (
    PARTITION BY sha ORDER BY export_date, {models.latest_first_order(COMMITS)}) = 1"""

STREAM_NEW_COMMITS = models.over(
    f"""SELECT cleaned.*, export_date
        FROM ({models.STG_COMMITS}) AS cleaned JOIN raw_commits ON sha = commit_sha""",
    raw_commits=_FIRST_ARRIVALS,
)

STREAM_QUALITY_MONITOR = " UNION ALL ".join(
    f"""SELECT '{source.name}' AS table_name, export_date, count(*) AS row_count,
               count(*) - count(key) AS null_key_rows,
               count(DISTINCT key) FILTER (export_date = first_export) AS new_keys,
               count(key) - new_keys AS repeated_rows, mark,
               count(*) FILTER ({time_col} <= mark) AS late_rows
        FROM (SELECT *, {" || '#' || ".join(source.keys)} AS key,
                     min(export_date) OVER (PARTITION BY {", ".join(source.keys)}) AS first_export,
                     (SELECT max({time_col}) FROM {source.name}
                      WHERE export_date < this.export_date) AS mark
              FROM {source.name} AS this)
        GROUP BY export_date, mark"""
    for source, time_col in zip(
        ACTIVITY_SOURCES, ("author_date", "updated_at", "updated_at")
    )
)

STREAM_ISSUE_TRANSITIONS = """
WITH offered AS (
    SELECT repo_full_name AS repo_id, issue_number, export_date, updated_at,
           closed_at IS NOT NULL AS is_closed
    FROM raw_issues
    WHERE NOT is_pull_request AND repo_full_name IS NOT NULL AND issue_number IS NOT NULL
      AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_id, issue_number, export_date
                               ORDER BY updated_at DESC, closed_at DESC NULLS LAST) = 1),
accepted AS (
    SELECT *, lag(is_closed) OVER (PARTITION BY repo_id, issue_number ORDER BY export_date) AS was
    FROM offered AS this
    WHERE NOT EXISTS (
        FROM offered WHERE repo_id = this.repo_id AND issue_number = this.issue_number
                       AND export_date < this.export_date AND updated_at >= this.updated_at))
SELECT * EXCLUDE (was),
       if(was IS NULL, 'first_seen', if(is_closed, 'closed', 'reopened')) AS transition
FROM accepted WHERE was IS DISTINCT FROM is_closed"""

STREAM_REPOSITORY_HISTORY = f"""
SELECT full_name, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY full_name ORDER BY updated_at) AS valid_to, language,
       license_name, default_branch, stargazers_count, archived, export_date
FROM (SELECT * FROM raw_repositories WHERE full_name IS NOT NULL AND updated_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY full_name, updated_at
                                 ORDER BY export_date, {models.latest_first_order(REPOSITORIES)}) = 1)"""

STREAM_PR_COMMENTS = """
SELECT p.repo_full_name AS repo_id, pr_number, p.updated_at, count(merged_at) > 0 AS is_merged,
       max(comments) AS comments
FROM raw_pull_requests AS p
JOIN raw_issues AS i
  ON is_pull_request AND i.repo_full_name = p.repo_full_name AND issue_number = pr_number
 AND i.updated_at BETWEEN p.updated_at - INTERVAL 24 HOUR AND p.updated_at + INTERVAL 24 HOUR
GROUP BY ALL"""

STREAM_DAILY_ACTIVITY = models.FACT_REPO_ACTIVITY

STREAM_SLIDING_COMMITS = f"""
SELECT repo_id, date_trunc('week', day)::DATE - 7 * back::INT AS period_start,
       period_start + 28 AS period_end, count(DISTINCT sha) AS commits,
       count(DISTINCT committer_login) AS committers
FROM ({APPLIED_COMMITS}), range(4) AS weeks(back) GROUP BY repo_id, period_start"""

_LATEST_EXPORT = "(SELECT max(export_date) FROM ({}))".format(
    " UNION ALL ".join(f"SELECT export_date FROM {source.name}" for source in SOURCES)
)

STREAM_LEADERBOARD = f"""
SELECT repo_id, {_LATEST_EXPORT} AS run_date, COLUMNS('_30d$'), score_global, repo_rank
FROM ({models.SCORING_REPOSITORIES.replace(models.RUN_DATE, _LATEST_EXPORT)})"""

STREAM_COMMIT_SESSIONS = """
WITH pauses AS (
    SELECT *, author_date > lag(author_date) OVER (PARTITION BY author_login ORDER BY author_date)
                            + INTERVAL 2 HOUR AS paused
    FROM raw_commits
    WHERE sha IS NOT NULL AND author_date IS NOT NULL AND author_login <> 'Unknown'),
numbered AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY author_login ORDER BY author_date)
               AS session
    FROM pauses)
SELECT author_login, min(author_date) AS session_start, max(author_date) AS session_end,
       count(DISTINCT sha) AS commits, count(DISTINCT repo_full_name) AS repos
FROM numbered GROUP BY author_login, session"""
