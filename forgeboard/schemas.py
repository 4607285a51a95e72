"""Schemas, keys and recency ordering for the four exported source tables."""

from __future__ import annotations

from dataclasses import dataclass

# Placeholder for a missing author or language in the silver layer.
UNKNOWN = "Unknown"


@dataclass(frozen=True, eq=False)
class Source:
    """An exported source table. ``columns`` maps names to SQL types, in tie-breaking order."""

    name: str
    columns: dict[str, str]
    keys: tuple[str, ...]
    changed_at: str

    @property
    def schema(self) -> str:
        """DDL schema of the stored table: all exported columns, followed by ``export_date``."""
        fields = [f"{name} {sql_type}" for name, sql_type in self.columns.items()]
        return ", ".join([*fields, "export_date date"])

    @property
    def file_pattern(self) -> str:
        return f"{self.name}_*.csv"

    @property
    def recency(self) -> tuple[str, str]:
        """Sort columns that determine the latest record for a key, most significant first."""
        return self.changed_at, "export_date"


REPOSITORIES = Source(
    name="raw_repositories",
    columns={
        "full_name": "string",
        "owner_login": "string",
        "license_name": "string",
        "watchers_count": "bigint",
        "default_branch": "string",
        "has_wiki": "boolean",
        "has_pages": "boolean",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
        "pushed_at": "timestamp_ntz",
        "stargazers_count": "int",
        "forks_count": "int",
        "open_issues_count": "int",
        "description": "string",
        "language": "string",
        "archived": "boolean",
    },
    keys=("full_name",),
    changed_at="updated_at",
)

COMMITS = Source(
    name="raw_commits",
    columns={
        "sha": "string",
        "repo_full_name": "string",
        "author_login": "string",
        "committer_login": "string",
        "author_date": "timestamp_ntz",
        "committer_date": "timestamp_ntz",
        "message": "string",
    },
    keys=("sha",),
    changed_at="committer_date",
)

PULL_REQUESTS = Source(
    name="raw_pull_requests",
    columns={
        "repo_full_name": "string",
        "pr_number": "bigint",
        "user_login": "string",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
        "closed_at": "timestamp_ntz",
        "merged_at": "timestamp_ntz",
        "draft": "boolean",
    },
    keys=("repo_full_name", "pr_number"),
    changed_at="updated_at",
)

ISSUES = Source(
    name="raw_issues",
    columns={
        "repo_full_name": "string",
        "issue_number": "bigint",
        "comments": "int",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
        "closed_at": "timestamp_ntz",
        "is_pull_request": "boolean",
        "state": "string",
    },
    keys=("repo_full_name", "issue_number"),
    changed_at="updated_at",
)

SOURCES = (REPOSITORIES, COMMITS, PULL_REQUESTS, ISSUES)
ACTIVITY_SOURCES = (COMMITS, PULL_REQUESTS, ISSUES)
SOURCES_BY_NAME = {source.name: source for source in SOURCES}
