"""Network analyses exposed as named queries over a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgeboard.models.queries import stg_commits
from forgeboard.network import components
from forgeboard.network.centrality import k_core, pagerank
from forgeboard.network.communities import detect_communities
from forgeboard.network.links import author_links, build_indexed_network
from forgeboard.network.similarity import find_most_similar


def related_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's five nearest neighbours by Jaccard similarity of commit authors."""
    return find_most_similar(_read_links(spark, data_dir))


def repository_ecosystems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repositories into ecosystems: connected components linked by shared authors."""
    return components.find_ecosystems(_read_links(spark, data_dir))


def fork_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repositories into fork families by their shared commits."""
    return components.fork_families(stg_commits(spark, data_dir))


def repository_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's PageRank in the network, to complement the activity score."""
    return pagerank(build_indexed_network(_read_links(spark, data_dir)))


def collaboration_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 3-core: repositories with 3+ authors who each work on 3+ such repositories."""
    return k_core(_read_links(spark, data_dir))


def repository_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repositories into densely connected communities for peer comparison."""
    return detect_communities(build_indexed_network(_read_links(spark, data_dir)))


def _read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return author_links(stg_commits(spark, data_dir))
