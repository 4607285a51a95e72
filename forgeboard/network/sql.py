"""Reference SQL (DuckDB dialect) used to validate the exact network analyses in tests."""

from __future__ import annotations

LINKS = """
SELECT DISTINCT repo_full_name AS repo, author_login AS author FROM raw_commits
WHERE sha IS NOT NULL AND repo_full_name IS NOT NULL AND author_login NOT IN ('', 'Unknown')
  AND NOT ends_with(author_login, '[bot]')"""

RELATED_REPOSITORIES = f"""
WITH links AS (SELECT *, count(*) OVER (PARTITION BY repo) AS size FROM ({LINKS})),
pairs AS (
    SELECT a.repo AS repo_id, b.repo AS related_repo_id, count(*) AS shared_authors,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM links AS a JOIN links AS b ON a.author = b.author AND a.repo <> b.repo
    GROUP BY a.repo, b.repo, a.size, b.size HAVING count(*) >= 2)
SELECT repo_id,
       row_number() OVER (PARTITION BY repo_id ORDER BY similarity DESC, related_repo_id)
           AS position,
       related_repo_id, shared_authors, similarity
FROM pairs QUALIFY position <= 5"""


def _components_sql(edges_sql: str) -> str:
    """Build a connected components query over the (repo, connector) edges in `edges_sql`.

    Each repository is labelled with the minimum repository ID in its component.
    """
    return f"""
    WITH RECURSIVE links(repo, connector) AS MATERIALIZED ({edges_sql}),
    neighbours AS MATERIALIZED (
        SELECT DISTINCT a.repo, b.repo AS other FROM links AS a JOIN links AS b USING (connector)),
    reached(repo, origin) AS (
        SELECT repo, repo FROM neighbours GROUP BY repo HAVING repo = min(other)
        UNION
        SELECT other, origin FROM reached JOIN neighbours USING (repo) WHERE origin < other),
    placed AS (FROM links JOIN (SELECT repo, min(origin) AS origin FROM reached GROUP BY repo)
               USING (repo))
    FROM (SELECT repo, origin, count(*) AS own_links FROM placed GROUP BY ALL)
    JOIN (SELECT origin, count(DISTINCT repo) AS repos, count(DISTINCT connector) AS connectors
          FROM placed GROUP BY origin) USING (origin)"""


REPOSITORY_ECOSYSTEMS = f"""
SELECT repo AS repo_id, origin AS ecosystem_id, repos AS ecosystem_repos,
       connectors AS ecosystem_authors
FROM ({_components_sql(LINKS)})"""

_SHARED_COMMITS = """
SELECT DISTINCT repo_full_name, sha FROM raw_commits AS own
WHERE EXISTS (FROM raw_commits AS other
              WHERE other.sha = own.sha AND other.repo_full_name <> own.repo_full_name)"""

FORK_FAMILIES = f"""
SELECT repo AS repo_id, origin AS family_id, repos AS family_repos,
       connectors AS family_shared_commits, own_links AS shared_commits
FROM ({_components_sql(_SHARED_COMMITS)})"""

REPOSITORY_INFLUENCE = f"""
WITH RECURSIVE links AS ({LINKS}),
arcs AS MATERIALIZED (
    SELECT 'r' || repo AS node, 'a' || author AS target FROM links
    UNION ALL
    SELECT 'a' || author, 'r' || repo FROM links),
ranks(iteration, node, degree, nodes, value) AS (
    SELECT 0, node, count(*), count(*) OVER (), 1 / count(*) OVER () FROM arcs GROUP BY node
    UNION ALL
    SELECT iteration + 1, target, count(*), nodes, 0.15 / nodes + 0.85 * sum(value / degree)
    FROM ranks JOIN arcs USING (node) WHERE iteration < 20 GROUP BY iteration, target, nodes)
SELECT node[2:] AS repo_id, degree AS authors, value AS influence
FROM ranks WHERE iteration = 20 AND node LIKE 'r%'"""

COLLABORATION_CORE = f"""
WITH RECURSIVE links AS ({LINKS}),
peeled(repo, author, settled) AS (
    SELECT repo, author, false FROM links
    UNION ALL
    SELECT repo, author, bool_and(stays) OVER ()
    FROM (SELECT *, least(count(*) OVER (PARTITION BY repo),
                          count(*) OVER (PARTITION BY author)) >= 3 AS stays
          FROM peeled WHERE NOT settled)
    QUALIFY stays)
SELECT repo AS repo_id, count(*) AS core_authors,
       (SELECT count(*) FROM links WHERE links.repo = peeled.repo) AS authors
FROM peeled WHERE settled GROUP BY repo"""
