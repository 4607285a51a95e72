"""The models stated in plain SQL (DuckDB's dialect) over the raw tables, to test them against."""

from __future__ import annotations

from forgeboard.schemas import COMMITS, ISSUES, PULL_REQUESTS, REPOSITORIES, Source


def over(query: str, **tables: str) -> str:
    """``query`` with some of the tables that it reads replaced by other queries."""
    stand_ins = ", ".join(f"other_{name} AS ({sql})" for name, sql in tables.items())
    renamed = ", ".join(f"{name} AS (SELECT * FROM other_{name})" for name in tables)
    return f"WITH {stand_ins} SELECT * FROM (WITH {renamed} SELECT * FROM ({query}))"


def latest_first_order(source: Source) -> str:
    """The ORDER BY list that puts a key's newest row first."""
    return ", ".join(
        f"{name} DESC NULLS LAST" for name in (*source.recency, *source.columns)
    )


def newest(source: Source, where: str = "true") -> str:
    """The newest row of each complete key, among the rows that meet ``where``."""
    complete = " AND ".join(f"{key} IS NOT NULL" for key in source.keys)
    return f"""
        SELECT * FROM {source.name} WHERE {complete} AND {where}
        QUALIFY row_number() OVER (
            PARTITION BY {", ".join(source.keys)} ORDER BY {latest_first_order(source)}) = 1"""


LATEST_REPOSITORIES = newest(REPOSITORIES)
LATEST_COMMITS = newest(COMMITS)
LATEST_PULL_REQUESTS = newest(PULL_REQUESTS)
LATEST_ISSUES = newest(ISSUES)

RUN_DATE = "DATE '2024-03-31'"

STG_REPOSITORIES = f"""
SELECT full_name AS repo_id, owner_login, license_name, watchers_count, default_branch, has_wiki,
       has_pages, created_at, updated_at, pushed_at, stargazers_count, forks_count,
       open_issues_count, ifnull(description, 'No description') AS description,
       ifnull(language, 'Unknown') AS language, {RUN_DATE} - created_at::DATE AS repo_age_days
FROM raw_repositories WHERE archived IS FALSE"""

STG_COMMITS = """
SELECT sha AS commit_sha, repo_full_name AS repo_id, committer_login,
       ifnull(author_login, 'Unknown') AS author_login, author_date, committer_date,
       dayofweek(author_date) AS day_of_week, hour(author_date) AS hour_of_day,
       substring(message, 1, 200) AS message
FROM raw_commits WHERE sha IS NOT NULL"""

STG_PULL_REQUESTS = """
SELECT repo_full_name AS repo_id, ifnull(user_login, 'Unknown') AS author_login, pr_number,
       created_at, updated_at, closed_at, merged_at, merged_at IS NOT NULL AS is_merged,
       draft IS TRUE AS is_draft,
       date_diff('hour', created_at, ifnull(merged_at, closed_at)) AS time_to_close_hours
FROM raw_pull_requests WHERE pr_number IS NOT NULL"""

STG_ISSUES = """
SELECT repo_full_name AS repo_id, issue_number, comments, created_at, updated_at, closed_at,
       is_pull_request, date_diff('hour', created_at, closed_at) AS time_to_close_hours
FROM raw_issues WHERE issue_number IS NOT NULL AND is_pull_request IS FALSE"""

DIM_REPOSITORY = f"""
SELECT repo_id, repo_id AS repo_name, owner_login, description, language, license_name,
       stargazers_count AS stars_count, forks_count, watchers_count, created_at, repo_age_days,
       default_branch, has_wiki, has_pages
FROM ({over(STG_REPOSITORIES, raw_repositories=LATEST_REPOSITORIES)})"""

CONTRIBUTIONS = """
SELECT * FROM (
    SELECT author_login AS contributor_id, repo_full_name, author_date AS made_at, export_date
    FROM raw_commits WHERE sha IS NOT NULL
    UNION ALL
    SELECT user_login, repo_full_name, created_at, export_date
    FROM raw_pull_requests WHERE pr_number IS NOT NULL)
WHERE contributor_id <> 'Unknown'"""

DIM_CONTRIBUTOR = f"""
SELECT contributor_id, min(made_at) AS first_contribution_at,
       count(DISTINCT repo_full_name) AS repos_contributed_to, count(*) AS total_activities
FROM ({CONTRIBUTIONS}) GROUP BY ALL"""

DIM_DATE = """
WITH last AS (SELECT max(export_date) AS run_date FROM raw_repositories),
days AS (
    SELECT run_date - back::INTEGER AS d FROM last, range(2000) AS steps(back)
    WHERE run_date - back::INTEGER >= run_date - INTERVAL 5 YEAR)
SELECT replace(d::VARCHAR, '-', '')::INTEGER AS date_id, d AS full_date, year(d) AS year,
       month(d) AS month, weekofyear(d) AS week_of_year, day(d) AS day_of_month,
       dayofweek(d) AS day_of_week, dayname(d) AS day_name, monthname(d) AS month_name,
       isodow(d) >= 6 AS is_weekend, quarter(d) AS quarter
FROM days"""

FACT_REPO_ACTIVITY = """
WITH real_issues AS (
    SELECT * FROM raw_issues WHERE issue_number IS NOT NULL AND is_pull_request IS FALSE),
happenings(repo_id, moment, what, login, hours) AS (
    SELECT repo_full_name, committer_date, 'commit', committer_login, NULL
    FROM raw_commits WHERE sha IS NOT NULL
    UNION ALL
    SELECT repo_full_name, created_at, if(merged_at IS NULL, 'pr', 'merged pr'), NULL,
           date_diff('hour', created_at, closed_at)
    FROM raw_pull_requests WHERE pr_number IS NOT NULL
    UNION ALL
    SELECT repo_full_name, created_at, 'issue', NULL, date_diff('hour', created_at, closed_at)
    FROM real_issues
    UNION ALL
    SELECT repo_full_name, closed_at, 'closure', NULL, NULL FROM real_issues),
placed AS (
    SELECT repo_id, moment::DATE AS activity_date, if(repo_id IS NULL, NULL, what) AS what, login,
           hours
    FROM happenings WHERE moment IS NOT NULL)
SELECT repo_id, activity_date, replace(activity_date::VARCHAR, '-', '')::INTEGER AS date_id,
       count(*) FILTER (what = 'commit') AS commits_count,
       count(DISTINCT login) FILTER (what = 'commit') AS unique_committers,
       count(*) FILTER (what LIKE '%pr') AS prs_opened,
       count(*) FILTER (what = 'merged pr') AS prs_merged,
       avg(hours) FILTER (what LIKE '%pr') AS avg_pr_close_hours,
       count(*) FILTER (what = 'issue') AS issues_opened,
       count(*) FILTER (what = 'closure') AS issues_closed,
       avg(hours) FILTER (what = 'issue') AS avg_issue_close_hours
FROM placed GROUP BY repo_id, activity_date"""

RECENT_ACTIVITY = f"""
SELECT repo_id,
       ifnull(sum(commits_count) FILTER (age <= 30), 0)::BIGINT AS commits_30d,
       ifnull(sum(prs_merged) FILTER (age <= 30), 0)::BIGINT AS prs_merged_30d,
       ifnull(sum(unique_committers) FILTER (age <= 30), 0)::BIGINT AS unique_committers_30d,
       avg(avg_pr_close_hours) FILTER (age <= 30) AS avg_pr_close_hours_30d,
       sum(prs_opened)::BIGINT AS total_prs_lifetime_lifetime,
       sum(prs_merged)::BIGINT AS total_merged_lifetime,
       sum(issues_opened)::BIGINT AS total_issues_lifetime,
       sum(issues_closed)::BIGINT AS total_issues_closed_lifetime
FROM (SELECT *, {RUN_DATE} - activity_date AS age FROM ({FACT_REPO_ACTIVITY})) GROUP BY repo_id"""

REPO_METRICS = f"""
SELECT *,
       if(total_prs_lifetime_lifetime = 0, 0,
          total_merged_lifetime / total_prs_lifetime_lifetime) AS pr_merge_ratio,
       if(total_issues_lifetime = 0, 0,
          total_issues_closed_lifetime / total_issues_lifetime) AS issue_resolution_ratio
FROM ({DIM_REPOSITORY}) JOIN ({RECENT_ACTIVITY}) USING (repo_id)"""

SCORING_REPOSITORIES = f"""
WITH deciles AS (
    SELECT *, ntile(10) OVER by_commits AS rank_commits, ntile(10) OVER by_prs AS rank_prs,
           ntile(10) OVER by_people AS rank_contributors,
           ntile(10) OVER by_speed AS rank_reaction_time
    FROM ({REPO_METRICS})
    WINDOW by_commits AS (ORDER BY commits_30d, repo_id),
           by_prs AS (ORDER BY prs_merged_30d, repo_id),
           by_people AS (ORDER BY unique_committers_30d, repo_id),
           by_speed AS (ORDER BY round(avg_pr_close_hours_30d, 6) DESC NULLS LAST, repo_id)),
summed AS (
    SELECT *, rank_commits + rank_prs + rank_contributors + rank_reaction_time AS decile_sum
    FROM deciles)
SELECT * EXCLUDE (decile_sum), 100 * (COLUMNS('^rank_(.*)') - 1) / 9 AS 'score_\\1',
       100 * (decile_sum - 4) / 36 AS score_global,
       rank() OVER (ORDER BY decile_sum DESC) AS repo_rank
FROM summed"""
