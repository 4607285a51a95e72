"""Reference SQL (DuckDB dialect) used to test the data quality checks and audits."""

from __future__ import annotations

from forgeboard.models import sql as models
from forgeboard.schemas import ISSUES, PULL_REQUESTS, REPOSITORIES, SOURCES, Source

WITH_MODELS = f"""
WITH stg_repositories AS ({models.STG_REPOSITORIES}), stg_commits AS ({models.STG_COMMITS}),
     stg_pull_requests AS ({models.STG_PULL_REQUESTS}), stg_issues AS ({models.STG_ISSUES}),
     dim_repository AS ({models.DIM_REPOSITORY}), dim_date AS ({models.DIM_DATE}),
     fact_repo_activity AS ({models.FACT_REPO_ACTIVITY}),
     scoring_repositories AS ({models.SCORING_REPOSITORIES})
"""

CHECK_UNIQUE = " UNION ALL ".join(
    f"""SELECT '{source.name}' AS table_name, {" || '#' || ".join(source.keys)} AS key_value,
               count(*) AS n_records
        FROM {source.name} WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""
    for source in SOURCES
)

CHECK_NOT_NULL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {repo_expr} AS repo_full_name,
               {time_col} AS event_time, export_date
        FROM {table} WHERE {column} IS NULL"""
    for table, column, repo_expr, time_col in [
        ("raw_repositories", "full_name", "NULL", "created_at"),
        ("raw_commits", "sha", "repo_full_name", "author_date"),
        ("raw_pull_requests", "pr_number", "repo_full_name", "created_at"),
        ("raw_issues", "issue_number", "repo_full_name", "created_at"),
    ]
)

CHECK_ACCEPTED_VALUES = f"""{WITH_MODELS}
SELECT 'raw_issues.state' AS target, state AS bad_value, count(*) AS n_records
FROM raw_issues WHERE state <> 'open' AND state <> 'closed' GROUP BY ALL
UNION ALL
SELECT 'stg_commits.day_of_week', day_of_week::VARCHAR, count(*)
FROM stg_commits WHERE day_of_week NOT BETWEEN 0 AND 6 GROUP BY ALL"""

CHECK_RELATIONSHIPS = WITH_MODELS + " UNION ALL ".join(
    f"""SELECT '{child}.{key}' AS child, {key}::VARCHAR AS missing_key, count(*) AS n_records
        FROM {child} ANTI JOIN {parent} USING ({key}) WHERE {key} IS NOT NULL GROUP BY ALL"""
    for child, key, parent in [
        ("scoring_repositories", "repo_id", "dim_repository"),
        ("fact_repo_activity", "repo_id", "dim_repository"),
        ("fact_repo_activity", "date_id", "dim_date"),
    ]
)

CHECK_CHRONOLOGY = """
SELECT * FROM (
    SELECT pr_number AS entity_id, 'pull_request' AS entity_type, created_at, closed_at
    FROM raw_pull_requests
    UNION ALL
    SELECT issue_number, 'issue', created_at, closed_at FROM raw_issues WHERE NOT is_pull_request)
WHERE entity_id IS NOT NULL AND created_at >= closed_at"""

_UNIQUE_COLUMNS = [
    ("raw_repositories", "full_name"),
    ("stg_repositories", "repo_id"),
    ("stg_pull_requests", "pr_number"),
    ("stg_issues", "issue_number"),
    ("stg_commits", "commit_sha"),
    ("dim_repository", "repo_id"),
    ("scoring_repositories", "repo_id"),
]
_REQUIRED_COLUMNS = _UNIQUE_COLUMNS + [
    ("raw_commits", "sha"),
    ("raw_pull_requests", "pr_number"),
    ("raw_issues", "issue_number"),
    ("stg_pull_requests", "repo_id"),
    ("stg_commits", "day_of_week"),
    ("scoring_repositories", "score_global"),
    ("scoring_repositories", "repo_rank"),
]
_VIOLATION_QUERIES = {
    **{
        f"unique:{table}.{name}": f"SELECT {name} FROM {table} GROUP BY 1 HAVING count({name}) > 1"
        for table, name in _UNIQUE_COLUMNS
    },
    **{
        f"not_null:{table}.{name}": f"FROM {table} WHERE {name} IS NULL"
        for table, name in _REQUIRED_COLUMNS
    },
    "accepted_values:stg_commits.day_of_week": """
        SELECT DISTINCT day_of_week FROM stg_commits WHERE day_of_week NOT BETWEEN 0 AND 6""",
    "relationships:scoring_repositories.repo_id": """
        FROM scoring_repositories ANTI JOIN dim_repository USING (repo_id)""",
    "check_chronology": CHECK_CHRONOLOGY,
    "check_merge_rate": "FROM scoring_repositories WHERE pr_merge_ratio > 1",
    "check_ranking": """
        FROM scoring_repositories
        QUALIFY repo_rank = 1 AND max(score_global) OVER () > score_global""",
    "check_completeness": """
        FROM fact_repo_activity SEMI JOIN dim_repository USING (repo_id)
        ANTI JOIN scoring_repositories USING (repo_id)""",
}

RUN_DATA_TESTS = WITH_MODELS + " UNION ALL ".join(
    f"SELECT '{name}' AS test_name, count(*) AS failures, count(*) = 0 AS passed FROM ({query})"
    for name, query in _VIOLATION_QUERIES.items()
)

RECONCILE_LAYERS = WITH_MODELS + " UNION ALL ".join(
    f"""SELECT 'raw_{entity}' AS table_name, count(*) AS bronze_rows,
               count(*) - count({key}) AS no_key, count({key}) FILTER (NOT ({predicate})) AS not_issue,
               (SELECT count(*) FROM stg_{entity}) AS silver_rows,
               count({key}) FILTER ({predicate} AND {time_col} IS NULL) AS undated,
               count({key}) FILTER ({predicate} AND {time_col} IS NOT NULL AND repo_full_name IS NULL)
                   AS no_repo,
               (SELECT ifnull(sum({measure}), 0)::BIGINT FROM fact_repo_activity) AS fact_total
        FROM raw_{entity}"""
    for entity, key, predicate, time_col, measure in [
        ("commits", "sha", "true", "committer_date", "commits_count"),
        ("pull_requests", "pr_number", "true", "created_at", "prs_opened"),
        (
            "issues",
            "issue_number",
            "is_pull_request IS FALSE",
            "created_at",
            "issues_opened",
        ),
    ]
)

AUDIT_LOST_UPDATES = " UNION ALL ".join(
    f"""SELECT '{entity_type}' AS entity_type, repo_full_name AS repo_id, {id_col} AS entity_id,
               first_export, export_date AS newest_export, closed_at
        FROM ({models.newest(source, predicate)})
        JOIN (SELECT repo_full_name, {id_col}, export_date AS first_export,
                     count(closed_at) AS closed_rows
              FROM {source.name} WHERE {predicate} GROUP BY repo_full_name, {id_col}, export_date
              QUALIFY row_number() OVER (
                  PARTITION BY repo_full_name, {id_col} ORDER BY export_date) = 1)
             USING (repo_full_name, {id_col})
        WHERE closed_at IS NOT NULL AND closed_rows = 0"""
    for entity_type, source, id_col, predicate in [
        ("pull_request", PULL_REQUESTS, "pr_number", "true"),
        ("issue", ISSUES, "issue_number", "NOT is_pull_request"),
    ]
)

EXPORT_DIFFERENCES = f"""
WITH runs AS (
    SELECT export_date, lead(export_date) OVER (ORDER BY export_date) AS next_date
    FROM raw_repositories GROUP BY export_date),
listed AS (
    SELECT full_name, updated_at, export_date, next_date,
           struct_pack({", ".join(REPOSITORIES.columns)}) AS state
    FROM raw_repositories JOIN runs USING (export_date) WHERE full_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY full_name, export_date ORDER BY {models.latest_first_order(REPOSITORIES)}) = 1),
changes AS (
    SELECT ifnull(later.export_date, earlier.next_date) AS export_date,
           CASE WHEN earlier.full_name IS NULL THEN 'added'
                WHEN later.full_name IS NULL THEN 'removed'
                WHEN later.updated_at > earlier.updated_at THEN 'updated'
                WHEN later.state IS NOT DISTINCT FROM earlier.state THEN 'unchanged'
                ELSE 'silent' END AS change
    FROM listed AS later
    FULL JOIN listed AS earlier
      ON earlier.full_name = later.full_name AND earlier.next_date = later.export_date)
SELECT export_date, count(*) FILTER (change = 'added') AS added,
       count(*) FILTER (change = 'removed') AS removed,
       count(*) FILTER (change = 'updated') AS updated,
       count(*) FILTER (change = 'unchanged') AS unchanged,
       count(*) FILTER (change = 'silent') AS silently_changed
FROM runs LEFT JOIN changes USING (export_date) GROUP BY export_date"""

AUDIT_CLOCK_ANOMALIES = """
SELECT sha AS commit_sha, repo_full_name AS repo_id, export_date, author_date, committer_date,
       CASE WHEN author_date >= export_date + 1 OR committer_date >= export_date + 1
                THEN 'after_export'
            WHEN author_date < '1971-01-01' OR committer_date < '1971-01-01' THEN 'unset_clock'
            WHEN author_date > committer_date THEN 'applied_before_written' END AS problem
FROM raw_commits WHERE sha IS NOT NULL AND problem IS NOT NULL"""

AUDIT_NAME_VARIANTS = """
WITH mentioned(kind, spelling) AS (
    SELECT 'repository', full_name FROM raw_repositories
    UNION ALL SELECT 'repository', repo_full_name FROM raw_commits
    UNION ALL SELECT 'repository', repo_full_name FROM raw_pull_requests
    UNION ALL SELECT 'repository', repo_full_name FROM raw_issues
    UNION ALL SELECT 'login', unnest([author_login, committer_login]) FROM raw_commits
    UNION ALL SELECT 'login', user_login FROM raw_pull_requests)
SELECT *, first(spelling) OVER alike AS usual_spelling, first(mentions) OVER alike AS usual_mentions
FROM (SELECT *, count(*) AS mentions FROM mentioned WHERE spelling IS NOT NULL GROUP BY ALL)
WINDOW alike AS (PARTITION BY kind, lower(trim(spelling, ' ')) ORDER BY mentions DESC, spelling)
QUALIFY row_number() OVER alike > 1"""


def _column_profile_sql(source: Source, column: str) -> str:
    is_timestamp = source.columns[column] == "timestamp_ntz"
    text_expr = (
        "strftime(value, '%Y-%m-%d %H:%M:%S')" if is_timestamp else "value::VARCHAR"
    )
    return f"""
    SELECT *, null_count / row_count - lag(null_count / row_count) OVER (ORDER BY export_date)
                  AS null_share_change
    FROM (SELECT '{source.name}' AS table_name, export_date, '{column}' AS column_name,
                 sum(n)::BIGINT AS row_count, sum(if(value IS NULL, n, 0))::BIGINT AS null_count,
                 count(value) AS distinct_count,
                 arg_min({text_expr}, value) AS min_value, arg_max({text_expr}, value) AS max_value,
                 first({text_expr} ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
                 max(if(value IS NULL, 0, n)) AS top_count
          FROM (SELECT export_date, {column} AS value, count(*) AS n
                FROM {source.name} GROUP BY ALL)
          GROUP BY export_date)"""


PROFILE_BRONZE = " UNION ALL ".join(
    _column_profile_sql(source, column)
    for source in SOURCES
    for column in source.columns
)
