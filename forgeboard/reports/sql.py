"""Reference SQL (DuckDB dialect) used to test the exact, non-approximate reports."""

from __future__ import annotations

from forgeboard.models import sql as models
from forgeboard.plans.sql import SNAPSHOT_REPOSITORIES
from forgeboard.reports.backtest import MEASURES
from forgeboard.schemas import SOURCES

_SCORES_ON_RUN_DATE = models.over(
    models.SCORING_REPOSITORIES.replace(models.RUN_DATE, "runs.run_date"),
    **{
        source.name: f"FROM {source.name} WHERE export_date <= runs.run_date"
        for source in SOURCES
    },
)

LEADERBOARD_HISTORY = f"""
WITH runs AS (
    SELECT export_date AS run_date, row_number() OVER (ORDER BY export_date) AS run
    FROM raw_repositories GROUP BY export_date),
boards AS MATERIALIZED (
    SELECT run, run_date, repo_id, score_global, repo_rank
    FROM runs, LATERAL ({_SCORES_ON_RUN_DATE}))
SELECT this.* EXCLUDE (run), previous.repo_rank AS previous_rank,
       previous.repo_rank - this.repo_rank AS rank_change
FROM boards AS this
LEFT JOIN boards AS previous ON previous.repo_id = this.repo_id AND previous.run = this.run - 1"""

SCORE_BACKTEST = f"""
WITH runs AS (
    SELECT DISTINCT export_date AS run_date FROM raw_repositories
    WHERE export_date + 30 <= (SELECT max(export_date) FROM raw_repositories)),
boards AS MATERIALIZED (FROM runs, LATERAL ({_SCORES_ON_RUN_DATE})),
observed AS (
    SELECT run_date, unnest({list(MEASURES)}) AS measure,
           round(unnest([{", ".join(MEASURES)}]), 6) AS x,
           (SELECT count(DISTINCT sha) FROM raw_commits
            WHERE repo_full_name = repo_id
              AND committer_date::DATE - run_date BETWEEN 1 AND 30) AS y
    FROM boards),
ranked AS (
    SELECT *, rank() OVER by_x + count(*) OVER by_x AS a, rank() OVER by_y + count(*) OVER by_y AS b
    FROM observed WHERE x IS NOT NULL
    WINDOW by_x AS (PARTITION BY run_date, measure ORDER BY x),
           by_y AS (PARTITION BY run_date, measure ORDER BY y))
SELECT run_date, measure, count(x) AS repo_count,
       if(least(count(DISTINCT x), count(DISTINCT y)) > 1, round(corr(a, b), 9), NULL)
           AS correlation
FROM (SELECT run_date, unnest({list(MEASURES)}) AS measure FROM runs)
LEFT JOIN ranked USING (run_date, measure)
GROUP BY run_date, measure"""

SCORING_CUSTOM_WEIGHTS = f"""
WITH bucketed AS (
    SELECT repo_id, ntile(100) OVER (ORDER BY commits_30d, repo_id) AS a,
           ntile(100) OVER (ORDER BY prs_merged_30d, repo_id) AS b,
           ntile(100) OVER (ORDER BY unique_committers_30d, repo_id) AS c,
           ntile(100) OVER (ORDER BY round(avg_pr_close_hours_30d, 6) DESC NULLS FIRST, repo_id)
               AS d,
           repo_rank AS standard_rank
    FROM ({models.SCORING_REPOSITORIES}))
SELECT repo_id, a AS rank_commits, b AS rank_prs, c AS rank_contributors, d AS rank_reaction_time,
       points * 100 / 990 AS score_global, rank() OVER (ORDER BY points DESC) AS repo_rank,
       standard_rank
FROM (SELECT *, 3 * a + 3 * b + 2 * c + 2 * d - 10 AS points FROM bucketed)"""

_CRITERIA = (
    "commits_30d",
    "prs_merged_30d",
    "unique_committers_30d",
    "round(avg_pr_close_hours_30d, 6) DESC NULLS LAST",
)


def _score_at_tie_position_sql(position: str) -> str:
    """Build the SQL for a repository's score at the given position within each group of ties."""
    deciles = [
        f"decile_at[{position} OVER (ORDER BY {criterion})]" for criterion in _CRITERIA
    ]
    return f"({' + '.join(deciles)} - 4) * 100 / 36"


SCORE_TIE_RANGES = f"""
WITH scores AS MATERIALIZED ({models.SCORING_REPOSITORIES})
SELECT repo_id, score_global, {_score_at_tie_position_sql("rank()")} AS lowest_score,
       {_score_at_tie_position_sql("count(*)")} AS highest_score
FROM scores, (SELECT list_sort(list(rank_commits)) AS decile_at FROM scores)"""

_HUMAN_SCORES = models.over(
    models.SCORING_REPOSITORIES,
    raw_commits="FROM raw_commits WHERE ifnull(author_login, '') NOT LIKE '%[bot]'",
    raw_pull_requests="FROM raw_pull_requests WHERE ifnull(user_login, '') NOT LIKE '%[bot]'",
)

LEADERBOARD_WITHOUT_BOTS = f"""
SELECT repo_id, human.score_global AS human_score, human.repo_rank AS human_rank,
       usual.score_global AS standard_score, usual.repo_rank AS standard_rank
FROM ({models.SCORING_REPOSITORIES}) AS usual
LEFT JOIN ({_HUMAN_SCORES}) AS human USING (repo_id)"""

LEADERBOARD_BY_LANGUAGE = f"""
SELECT language, row_number() OVER (peers ORDER BY repo_rank, repo_id) AS position, repo_id,
       score_global, repo_rank, count(*) OVER peers AS language_repos
FROM ({models.SCORING_REPOSITORIES}) WINDOW peers AS (PARTITION BY language)
QUALIFY position <= 10"""

OWNER_SCORECARD = f"""
SELECT owner_login, count(*) AS repos, sum(ifnull(stars_count, 0))::BIGINT AS stars,
       sum(commits_30d)::BIGINT AS commits_30d,
       sum(total_merged_lifetime) / greatest(sum(total_prs_lifetime_lifetime), 1) AS pr_merge_ratio,
       avg(score_global) AS avg_score, min(repo_rank) AS best_rank,
       first(repo_id ORDER BY repo_rank, repo_id) AS best_repo
FROM ({models.SCORING_REPOSITORIES}) GROUP BY owner_login"""

REPOSITORY_CHANGE_LOG = f"WITH versions AS ({SNAPSHOT_REPOSITORIES}) " + " UNION ALL ".join(
    f"""SELECT later.full_name AS repo_id, later.valid_from AS changed_at, '{name}' AS attribute,
               earlier.{name}::VARCHAR AS old_value, later.{name}::VARCHAR AS new_value
        FROM versions AS earlier
        JOIN versions AS later
          ON later.full_name = earlier.full_name AND later.valid_from = earlier.valid_to
        WHERE earlier.{name} IS DISTINCT FROM later.{name}"""
    for name in (
        "language",
        "license_name",
        "default_branch",
        "description",
        "archived",
    )
)

ACTIVITY_BY_VERSION = f"""
SELECT full_name AS repo_id, valid_from, valid_to, language, archived,
       count(DISTINCT sha) AS commits, count(DISTINCT committer_login) AS committers
FROM ({SNAPSHOT_REPOSITORIES})
LEFT JOIN raw_commits
  ON sha IS NOT NULL AND repo_full_name = full_name AND committer_date >= valid_from
 AND committer_date < ifnull(valid_to, 'infinity')
GROUP BY ALL"""

STAR_GROWTH_LEADERS = f"""
WITH versions AS ({SNAPSHOT_REPOSITORIES}),
gains AS (
    SELECT full_name AS repo_id, earlier.stargazers_count AS stars_then,
           latest.stargazers_count AS stars_now, stars_now::BIGINT - stars_then AS stars_gained
    FROM versions AS earlier JOIN versions AS latest USING (full_name)
    WHERE earlier.valid_from <= '2024-01-01' AND ifnull(earlier.valid_to > '2024-01-01', true)
      AND latest.valid_to IS NULL AND NOT latest.archived AND stars_gained IS NOT NULL)
SELECT row_number() OVER (ORDER BY stars_gained DESC, repo_id) AS position, * FROM gains
QUALIFY position <= 100"""

ACTIVITY_ROLLUP = f"""
SELECT ['quarter', 'year', 'language', 'total'][1 + bit_count(grouping(language, year, quarter))]
           AS level,
       language, year, quarter, sum(commits_count)::BIGINT AS commits,
       sum(prs_opened)::BIGINT AS prs_opened, sum(prs_merged)::BIGINT AS prs_merged,
       sum(issues_opened)::BIGINT AS issues_opened, sum(issues_closed)::BIGINT AS issues_closed,
       count(DISTINCT repo_id) AS active_repos
FROM ({models.FACT_REPO_ACTIVITY}) JOIN ({models.DIM_REPOSITORY}) USING (repo_id)
JOIN ({models.DIM_DATE}) USING (date_id)
GROUP BY ROLLUP (language, year, quarter) HAVING count(*) > 0"""

APPLIED_COMMITS = """
SELECT repo_full_name AS repo_id, committer_date::DATE AS day, sha, committer_login FROM raw_commits
WHERE sha IS NOT NULL AND repo_full_name IS NOT NULL AND committer_date IS NOT NULL"""

TRAILING_30D_ACTIVITY = f"""
WITH applied AS ({APPLIED_COMMITS})
SELECT repo_id, activity_date, count(DISTINCT sha) AS commits,
       count(DISTINCT committer_login) AS committers,
       count(DISTINCT day || committer_login) AS committer_days, count(DISTINCT day) AS active_days
FROM (SELECT DISTINCT repo_id, day AS activity_date FROM applied) JOIN applied USING (repo_id)
WHERE day BETWEEN activity_date - 30 AND activity_date GROUP BY ALL"""

COMMIT_RHYTHM = """
WITH slots AS (
    SELECT repo_full_name AS repo_id, dayofweek(author_date) AS d, hour(author_date) AS h,
           count(*) AS n
    FROM (SELECT DISTINCT repo_full_name, sha, author_date FROM raw_commits)
    WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)
SELECT repo_id, (sum(n) OVER repo)::BIGINT AS commits,
       sum(n * (d % 6 = 0)::INT) OVER repo / commits AS weekend_share,
       count(*) OVER repo AS slots_used, d AS peak_day, h AS peak_hour, n AS peak_commits
FROM slots WINDOW repo AS (PARTITION BY repo_id)
QUALIFY row_number() OVER (repo ORDER BY n DESC, d, h) = 1"""

ACTIVITY_SPIKES = f"""
WITH daily AS (SELECT repo_id, day, count(DISTINCT sha) AS n FROM ({APPLIED_COMMITS}) GROUP BY ALL),
baselines AS (
    SELECT this.repo_id, this.day AS activity_date, this.n AS commits, ifnull(earlier.n, 0) AS n
    FROM daily AS this CROSS JOIN range(1, 31) AS steps(back)
    LEFT JOIN daily AS earlier
      ON earlier.repo_id = this.repo_id AND earlier.day = this.day - back::INT)
SELECT repo_id, activity_date, commits, avg(n) AS baseline_mean, stddev_pop(n) AS baseline_stddev
FROM baselines GROUP BY ALL
HAVING commits >= 10 AND commits > baseline_mean + 3 * baseline_stddev + 1e-9"""

_CURRENT_WORK_ITEMS = f"""
SELECT repo_full_name AS repo_id, 'pull_request' AS entity_type, created_at, closed_at
FROM ({models.LATEST_PULL_REQUESTS})
UNION ALL
SELECT repo_full_name, 'issue', created_at, closed_at
FROM ({models.LATEST_ISSUES}) WHERE NOT is_pull_request"""

CLOSE_TIME_PERCENTILES = f"""
SELECT repo_id, entity_type, len(hours) AS closed_count, hours[(len(hours) + 1) // 2] AS p50_hours,
       hours[(9 * len(hours) + 9) // 10] AS p90_hours, hours[-1] AS max_hours
FROM (SELECT repo_id, entity_type,
             list_sort(list(date_diff('hour', created_at, closed_at))) AS hours
      FROM ({_CURRENT_WORK_ITEMS}) WHERE closed_at >= created_at GROUP BY ALL)"""

OPEN_BACKLOG = f"""
WITH items AS (
    SELECT repo_id, entity_type, created_at::DATE AS first_day, closed_at::DATE AS last_day
    FROM ({_CURRENT_WORK_ITEMS}) WHERE created_at IS NOT NULL AND (closed_at < created_at) IS NOT TRUE),
days AS (
    SELECT DISTINCT repo_id, entity_type, unnest([first_day, last_day]) AS activity_date FROM items)
SELECT repo_id, entity_type, activity_date, count(*) FILTER (first_day = activity_date) AS opened,
       count(*) FILTER (last_day = activity_date) AS closed,
       count(*) FILTER (ifnull(last_day > activity_date, true)) AS backlog
FROM days JOIN items USING (repo_id, entity_type) WHERE first_day <= activity_date GROUP BY ALL"""

NEWCOMER_PR_OUTCOMES = f"""
SELECT repo_full_name AS repo_id, is_newcomer, count(*) AS prs, count(merged_at) AS prs_merged,
       count(DISTINCT user_login) AS authors, count(merged_at) / count(*) AS merge_ratio
FROM (SELECT *, NOT EXISTS (
                 FROM raw_commits AS c
                 WHERE c.sha IS NOT NULL AND c.repo_full_name = p.repo_full_name
                   AND c.author_login = p.user_login
                   AND c.author_date < p.created_at) AS is_newcomer
      FROM ({models.LATEST_PULL_REQUESTS}) AS p
      WHERE created_at IS NOT NULL AND user_login <> 'Unknown')
GROUP BY repo_full_name, is_newcomer"""

CONTRIBUTOR_RETENTION = f"""
WITH dated AS (FROM ({models.CONTRIBUTIONS}) WHERE made_at IS NOT NULL),
members AS (
    SELECT contributor_id, date_trunc('month', min(made_at))::DATE AS cohort_month
    FROM dated GROUP BY contributor_id),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, made_at) AS months_since,
       count(DISTINCT contributor_id) AS active_contributors, cohort_size,
       active_contributors / cohort_size AS retention
FROM dated JOIN members USING (contributor_id) JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size"""

CONTRIBUTOR_CONCENTRATION = """
WITH shares AS (
    SELECT repo_full_name AS repo_id, author_login, count(DISTINCT sha) AS n FROM raw_commits
    WHERE repo_full_name IS NOT NULL AND sha IS NOT NULL AND author_login <> 'Unknown'
    GROUP BY ALL),
ordered AS (
    SELECT *, sum(n) OVER (PARTITION BY repo_id) AS total,
           sum(n) OVER (PARTITION BY repo_id ORDER BY n DESC, author_login) - n AS ahead
    FROM shares)
SELECT repo_id, sum(n)::BIGINT AS commits, count(*) AS authors,
       arg_min(author_login, ahead) AS top_author, max(n) / sum(n) AS top_share,
       count(*) FILTER (2 * ahead < total) AS bus_factor
FROM ordered GROUP BY repo_id"""

CONTRIBUTOR_STREAKS = f"""
WITH days AS (
    SELECT DISTINCT contributor_id, made_at::DATE AS day
    FROM ({models.CONTRIBUTIONS}) WHERE made_at IS NOT NULL),
starts AS (FROM days EXCEPT SELECT contributor_id, day + 1 FROM days),
ends AS (FROM days EXCEPT SELECT contributor_id, day - 1 FROM days),
runs AS (
    SELECT contributor_id, starts.day AS first_day,
           min(ends.day) FILTER (ends.day >= starts.day) - starts.day + 1 AS length,
           starts.day - max(ends.day) FILTER (ends.day < starts.day) - 1 AS pause
    FROM starts JOIN ends USING (contributor_id) GROUP BY contributor_id, starts.day)
SELECT contributor_id, sum(length)::BIGINT AS active_days, count(*) AS streaks,
       max(length) AS longest_streak,
       first(first_day ORDER BY length DESC, first_day) AS streak_start,
       max(pause) AS longest_pause
FROM runs GROUP BY contributor_id"""
