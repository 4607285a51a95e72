"""Cluster repositories into peer groups by activity volume."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, log1p

from forgeboard.operators.frames import union_all
from forgeboard.runtime.scratch import materialize_with_metric
from forgeboard.sources.exports import Exports

SIZE_FEATURES = ("commits", "authors", "prs", "issues")

# Effectively unlimited, so k-means stops on convergence rather than at the iteration limit.
_KMEANS_MAX_ITER = 2**31 - 1


def repository_sizes(exports: Exports) -> DataFrame:
    """Count distinct commits, authors, pull requests and issues per active repository."""

    def unpivot_ids(df: DataFrame, **columns: str) -> DataFrame:
        pairs = ", ".join(
            f"'{feature}', string({column})" for feature, column in columns.items()
        )
        stack_expr = f"stack({len(columns)}, {pairs}) AS (size, thing)"
        return df.selectExpr("repo_full_name AS repo_id", stack_expr)

    entity_dfs = [
        unpivot_ids(
            exports.commits.where("sha IS NOT NULL"),
            commits="sha",
            authors="author_login",
        ),
        unpivot_ids(exports.pull_requests, prs="pr_number"),
        unpivot_ids(exports.issues.where("NOT is_pull_request"), issues="issue_number"),
    ]
    return (
        union_all(entity_dfs)
        .where("repo_id IS NOT NULL AND thing IS NOT NULL")
        .distinct()
        .groupBy("repo_id")
        .agg(
            *[
                expr(f"count_if(size = '{feature}') AS {feature}")
                for feature in SIZE_FEATURES
            ]
        )
    )


def peer_groups(sizes: DataFrame, k: int = 6, seed: int = 0) -> DataFrame:
    """Add ``cluster_id`` using k-means on log-scaled sizes, numbered by ascending centroid sum."""
    sizes, row_count = materialize_with_metric(sizes)
    if not row_count:
        return sizes.selectExpr("*", "0 AS cluster_id")
    points = sizes.withColumn(
        "features", array_to_vector(array(*map(log1p, SIZE_FEATURES)))
    )
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=k, seed=seed, maxIter=_KMEANS_MAX_ITER, tol=0.01, solver="row"
    ).fit(points)
    sort_keys = [
        (centroid.sum(), index) for index, centroid in enumerate(model.clusterCenters())
    ]
    cluster_ranks = lit([sorted(sort_keys).index(key) for key in sort_keys])
    cluster_id = cluster_ranks[col("prediction")].alias("cluster_id")
    return model.transform(points).select(*sizes.columns, cluster_id)
