"""Reference SQL (DuckDB dialect) for testing the tables that the jobs persist.

Each query computes the expected final state directly, without replaying the loads in sequence.
"""

from __future__ import annotations

from forgeboard.models import sql as models
from forgeboard.models.sql import latest_first_order, over
from forgeboard.schemas import (
    COMMITS,
    ISSUES,
    PULL_REQUESTS,
    REPOSITORIES,
    SOURCES,
    Source,
)
from forgeboard.sources.sql import source_files_sql, valid_records_sql


def _null_key_predicate(source: Source) -> str:
    return "(" + " OR ".join(f"{key} IS NULL" for key in source.keys) + ")"


def _one_export_per_key(source: Source, agg_func: str) -> str:
    return f"""
        SELECT * FROM {source.name}
        QUALIFY {_null_key_predicate(source)}
             OR export_date = {agg_func}(export_date) OVER (PARTITION BY {", ".join(source.keys)})"""


def _after_watermark_sql(query: str, time: str) -> str:
    """Build SQL for rows whose ``time`` exceeds the high watermark of all earlier exports."""
    return f"""
        WITH offered AS ({query}),
        marks AS (
            SELECT export_date,
                   max(max({time})) OVER (
                       ORDER BY export_date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
            FROM offered GROUP BY export_date)
        SELECT offered.* FROM offered JOIN marks USING (export_date)
        WHERE mark IS NULL OR {time} > mark"""


def _table_size_sql(query: str, repo_col: str | None, **labels: str) -> str:
    label_exprs = ", ".join(f"'{value}' AS {name}" for name, value in labels.items())
    repo_count = f"count(DISTINCT {repo_col})" if repo_col else "NULL::BIGINT"
    return f"SELECT {label_exprs}, count(*) AS row_count, {repo_count} AS repo_count FROM ({query})"


def _loader_runs_sql(source: Source) -> str:
    """Build SQL counting cumulative files and valid records, plus new-key records, per delivery."""
    key_condition = " AND ".join(f"known.{key} = record.{key}" for key in source.keys)
    return f"""
        WITH records AS MATERIALIZED ({valid_records_sql(source)})
        SELECT run_date, '{source.name}' AS table_name,
               (SELECT count(*) FROM ({source_files_sql(source)})
                WHERE delivered_on <= run_date) AS file_count,
               (SELECT count(*) FROM records WHERE export_date <= run_date) AS valid,
               (SELECT count(*) FROM records AS record
                WHERE export_date <= run_date
                  AND NOT EXISTS (FROM {source.name} AS known WHERE {key_condition})
                  AND NOT EXISTS (
                      FROM records AS known
                      WHERE {key_condition} AND known.export_date < run_date)) AS unseen
        FROM (SELECT DISTINCT delivered_on AS run_date FROM export_files)"""


def _latest_with_deliveries_sql(
    source: Source, repo_col: str, login: str, closed_at: str
) -> str:
    query = f"FROM {source.name} UNION ALL BY NAME FROM ({valid_records_sql(source)})"
    return f"""
        SELECT '{source.name}' AS table_name, {repo_col} AS repo_id,
               {source.keys[-1]}::VARCHAR AS entity_id, {login}::VARCHAR AS login,
               {source.changed_at} AS changed_at, {closed_at}::TIMESTAMP AS closed_at, export_date
        FROM ({over(models.newest(source), **{source.name: query})})"""


LOAD_BRONZE_NEWEST = " UNION ALL ".join(
    [
        _latest_with_deliveries_sql(REPOSITORIES, "full_name", "owner_login", "NULL"),
        _latest_with_deliveries_sql(COMMITS, "repo_full_name", "author_login", "NULL"),
        _latest_with_deliveries_sql(
            PULL_REQUESTS, "repo_full_name", "user_login", "closed_at"
        ),
        _latest_with_deliveries_sql(ISSUES, "repo_full_name", "NULL", "closed_at"),
    ]
)

LOAD_BRONZE_FULL_REFRESH = " UNION ALL ".join(f"""SELECT run_date, table_name,
               CASE WHEN file_count = 0 THEN 'SKIP'
                    WHEN lag(file_count, 1, 0) OVER (ORDER BY run_date) = 0 THEN 'CREATE'
                    ELSE 'FULL' END AS mode,
               file_count, valid AS row_count
        FROM ({_loader_runs_sql(source)})""" for source in SOURCES)

LOAD_BRONZE_INCREMENTAL = f"""
SELECT run_date, table_name, if(file_count = 0, 'SKIP', 'REPLACE') AS mode, file_count,
       valid AS rows_loaded,
       if(file_count = 0, (SELECT count(*) FROM raw_repositories), valid) AS row_count
FROM ({_loader_runs_sql(REPOSITORIES)})""" + "".join(
    f""" UNION ALL
    SELECT run_date, table_name, if(file_count = 0, 'SKIP', 'APPEND'), file_count, unseen,
           (SELECT count(*) FROM {source.name}) + (sum(unseen) OVER (ORDER BY run_date))::BIGINT
    FROM ({_loader_runs_sql(source)})""" for source in (COMMITS, PULL_REQUESTS, ISSUES)
)

LOAD_REPLACE = f"""
SELECT * EXCLUDE (file_name, export_date) FROM ({valid_records_sql(REPOSITORIES, "visibility")})
UNION ALL
SELECT * EXCLUDE (export_date), NULL FROM raw_repositories
WHERE NOT EXISTS ({source_files_sql(REPOSITORIES)})"""

LOAD_APPEND_NEW = _one_export_per_key(COMMITS, "min")

LOAD_UPSERT = _one_export_per_key(PULL_REQUESTS, "max")

KEEP_NEWEST_ISSUES = f"""
SELECT *, if({_null_key_predicate(ISSUES)}, 1, count(*) OVER same) AS copies,
       if({_null_key_predicate(ISSUES)}, export_date, min(export_date) OVER same) AS first_export
FROM raw_issues WINDOW same AS (PARTITION BY repo_full_name, issue_number)
QUALIFY {_null_key_predicate(ISSUES)} OR row_number() OVER (same ORDER BY {latest_first_order(ISSUES)}) = 1"""

_APPENDED_COMMITS = _after_watermark_sql(
    "FROM raw_commits WHERE sha IS NOT NULL", "author_date"
)

_NON_PR_ISSUES = (
    "FROM raw_issues WHERE issue_number IS NOT NULL AND is_pull_request IS FALSE"
)

_MERGED_ISSUES = f"""
SELECT * FROM ({_after_watermark_sql(_NON_PR_ISSUES, "updated_at")})
QUALIFY repo_full_name IS NULL OR row_number() OVER (
    PARTITION BY repo_full_name, issue_number
    ORDER BY export_date DESC, {latest_first_order(ISSUES)}) = 1"""

INCREMENTAL_APPEND_COMMITS = over(models.STG_COMMITS, raw_commits=_APPENDED_COMMITS)

INCREMENTAL_MERGE_ISSUES = over(models.STG_ISSUES, raw_issues=_MERGED_ISSUES)

BACKFILL_LATE_COMMITS = f"""
WITH kept AS ({_APPENDED_COMMITS})
SELECT date_trunc('month', author_date)::DATE AS month, count(*) FILTER (NOT late) AS rows_before,
       count(*) FILTER (late) AS rows_added, count(*) AS rows_after
FROM (SELECT author_date, false AS late FROM kept
      UNION ALL
      SELECT author_date, true FROM ({models.LATEST_COMMITS}) ANTI JOIN kept USING (sha))
GROUP BY ALL"""

SNAPSHOT_REPOSITORIES = f"""
WITH offered AS (
    SELECT * FROM raw_repositories WHERE full_name IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY full_name, export_date ORDER BY {latest_first_order(REPOSITORIES)}) = 1)
SELECT *, md5(md5(full_name) || updated_at::VARCHAR) AS scd_id, updated_at AS scd_updated_at,
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY full_name ORDER BY updated_at) AS valid_to
FROM offered AS this
WHERE NOT EXISTS (
    FROM offered AS earlier
    WHERE earlier.full_name = this.full_name AND earlier.export_date < this.export_date
      AND earlier.updated_at >= this.updated_at)"""

_CALENDAR_TO_RUN_DATE = over(
    models.DIM_DATE, raw_repositories=f"SELECT {models.RUN_DATE} AS export_date"
)

BUILD_WAREHOUSE = " UNION ALL ".join(
    _table_size_sql(query, repo_col, model=model, layer=layer, kind=materialization)
    for model, layer, materialization, query, repo_col in [
        ("stg_repositories", "silver", "view", models.STG_REPOSITORIES, "repo_id"),
        ("stg_pull_requests", "silver", "view", models.STG_PULL_REQUESTS, "repo_id"),
        ("stg_commits", "silver", "table", models.STG_COMMITS, "repo_id"),
        ("stg_issues", "silver", "table", models.STG_ISSUES, "repo_id"),
        ("dim_repository", "gold", "table", models.DIM_REPOSITORY, "repo_id"),
        ("dim_contributor", "gold", "table", models.DIM_CONTRIBUTOR, None),
        ("dim_date", "gold", "table", _CALENDAR_TO_RUN_DATE, None),
        ("fact_repo_activity", "gold", "table", models.FACT_REPO_ACTIVITY, "repo_id"),
        (
            "scoring_repositories",
            "gold",
            "table",
            models.SCORING_REPOSITORIES,
            "repo_id",
        ),
    ]
)

_APPEND_NEW_BRONZE = {
    source.name: _one_export_per_key(source, "min")
    for source in (COMMITS, PULL_REQUESTS, ISSUES)
}


def _after_recurring_job_sql(model_sql: str) -> str:
    watermarked_sql = over(
        model_sql, raw_commits=_APPENDED_COMMITS, raw_issues=_MERGED_ISSUES
    )
    return over(watermarked_sql, **_APPEND_NEW_BRONZE)


BUILD_WAREHOUSE_INCREMENTAL = _after_recurring_job_sql(models.FACT_REPO_ACTIVITY)

RESUME_STOPPED_BUILD = " UNION ALL ".join(
    _table_size_sql(query, repo_col, table_name=name)
    for name, query, repo_col in [
        ("raw_repositories", "FROM raw_repositories", "full_name"),
        *[
            (name, query, "repo_full_name")
            for name, query in _APPEND_NEW_BRONZE.items()
        ],
        ("stg_commits", _after_recurring_job_sql(models.STG_COMMITS), "repo_id"),
        ("stg_issues", _after_recurring_job_sql(models.STG_ISSUES), "repo_id"),
        ("fact_repo_activity", BUILD_WAREHOUSE_INCREMENTAL, "repo_id"),
        (
            "scoring_repositories",
            _after_recurring_job_sql(models.SCORING_REPOSITORIES),
            "repo_id",
        ),
    ]
)

_LATEST_BRONZE = {source.name: models.newest(source) for source in SOURCES}

BUILD_WAREHOUSE_NEWEST_STATE = f"""
SELECT repo_id, COLUMNS('_30d$|_lifetime$'), score_global, repo_rank
FROM ({over(models.SCORING_REPOSITORIES, **_LATEST_BRONZE)})"""

_SCORES_FROM_CSV = over(
    models.SCORING_REPOSITORIES.replace(models.RUN_DATE, "DATE '2024-04-14'"),
    **{source.name: valid_records_sql(source) for source in SOURCES},
)

EXPORTS_TO_LEADERBOARD = f"""
SELECT repo_id, language, stars_count, repo_age_days, COLUMNS('_30d$|_ratio$'),
       score_global, repo_rank
FROM ({_SCORES_FROM_CSV})"""

REFRESH_FACT_INCREMENTALLY = over(models.FACT_REPO_ACTIVITY, **_LATEST_BRONZE)

REFRESH_CONTRIBUTORS_INCREMENTALLY = f"""
SELECT * FROM ({models.DIM_CONTRIBUTOR})
JOIN (SELECT contributor_id, min(export_date) AS first_export, max(export_date) AS last_export
      FROM ({models.CONTRIBUTIONS}) GROUP BY ALL) USING (contributor_id)"""
