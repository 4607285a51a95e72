"""Recommend repositories to authors using collaborative filtering on commit history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from forgeboard.functions.calendar import midnight
from forgeboard.network.links import LINK_KEY, by_people
from forgeboard.operators.frames import union_all
from forgeboard.operators.joins import join_spread
from forgeboard.operators.ranking import with_position
from forgeboard.runtime.scratch import stash

# Half-life of an author's weight in a repository's popularity, measured from their last commit.
_HALF_LIFE_DAYS = 60

# Round scores to this many decimals so that floating-point summation order doesn't affect ties.
_DECIMALS = 9


def recommend(commits: DataFrame, cutoff: date, top_k: int = 10) -> DataFrame:
    """Recommend ``top_k`` unseen repositories to each author active before ``cutoff``.

    Uses a two-step random walk from each of the author's repositories, through a contributor, to
    one of that contributor's repositories. Candidates are scored by transition probability and
    time-decayed popularity (``liveliness``). Probabilities are exact rather than sampled. If there
    are too few candidates, the most popular repositories fill the remaining slots.
    """
    idle_days = f"datediff('{cutoff}', max(author_date))"
    edges = stash(
        by_people(commits)
        .where(col("author_date") < midnight(cutoff))
        .groupBy(*LINK_KEY)
        .agg(
            expr(
                f"CAST(pow(0.5, {idle_days} / {_HALF_LIFE_DAYS}) AS decimal(8, 7)) AS warmth"
            )
        )
    )
    repos = edges.groupBy("repo_id").agg(expr("double(sum(warmth)) AS liveliness"))
    repo_ranks = with_position(
        repos.selectExpr("*", "-liveliness AS calm"), ["calm", "repo_id"]
    )
    repo_ranks = stash(
        repo_ranks.selectExpr("repo_id", "liveliness", "position AS chart_place")
    )
    seen = join_spread(
        edges.select(*LINK_KEY), repo_ranks.drop("liveliness"), ["repo_id"]
    )

    scores = join_spread(
        _transition_probabilities(edges.select(*LINK_KEY)), repo_ranks, ["repo_id"]
    )
    scores = scores.selectExpr(
        "origin", "chart_place", "sqrt(chance) * liveliness AS vote"
    )
    candidates = union_all(
        [
            _score_candidates(
                edges.selectExpr("author_login", "repo_id AS origin"), scores, top_k
            ),
            _popularity_fallbacks(seen, top_k),
            seen.selectExpr("author_login", "chart_place", "true AS known"),
        ]
    )
    rank_window = Window.partitionBy("author_login").orderBy(
        desc("score"), "chart_place"
    )
    recommendations = (
        candidates.groupBy("author_login", "chart_place")
        .agg(
            expr(f"round(sum(vote), {_DECIMALS}) AS score"), expr("max(known) AS known")
        )
        .where("known IS NULL")
        .withColumn("place", row_number().over(rank_window))
        .where(f"place <= {top_k}")
    )
    # Fallback ranks beyond the number of repositories sort last and are dropped by this join.
    return join_spread(recommendations, repo_ranks, ["chart_place"]).selectExpr(
        "author_login AS contributor_id", "bigint(place) AS position", "repo_id"
    )


def _transition_probabilities(edges: DataFrame) -> DataFrame:
    """Compute the two-step transition probability (``chance``) from ``origin`` to ``repo_id``.

    The probabilities are shared by all authors of the origin repository. An author with n
    repositories contributes n * n paths.
    """
    degrees = (
        edges.groupBy("author_login").agg(expr("count(*) AS exits")).where("exits > 1")
    )
    multi_repo_edges = stash(join_spread(edges, degrees, ["author_login"]))
    repo_degrees = multi_repo_edges.groupBy("repo_id").agg(expr("count(*) AS fellows"))
    first_hops = join_spread(multi_repo_edges, repo_degrees, ["repo_id"]).selectExpr(
        "repo_id AS origin", "author_login", "1D / fellows / exits AS chance"
    )
    paths = first_hops.join(multi_repo_edges.select(*LINK_KEY), "author_login")
    return paths.groupBy("origin", "repo_id").agg(F.sum("chance").alias("chance"))


def _score_candidates(origins: DataFrame, scores: DataFrame, top_k: int) -> DataFrame:
    """Return the total score (``vote``) of each candidate that could make an author's ``top_k``.

    Each author's origin with the most candidates (``widest``) is expanded only to its best
    ``degree + top_k``, and its scores are then looked up by join. This avoids pairing all authors
    of a high-fan-out repository with all its candidates. The pruning is lossless: any dropped
    candidate comes only from that origin and has at least ``top_k`` unseen candidates ahead of it.
    """
    scores = scores.withColumn("weakness", -F.round("vote", _DECIMALS))
    scores = stash(with_position(scores, ["origin", "weakness", "chart_place"]))
    ranges = scores.groupBy("origin").agg(
        expr("min(position) first"), expr("count(*) reach")
    )
    origins = stash(join_spread(origins, ranges, ["origin"]))
    author_stats = origins.groupBy("author_login").agg(
        expr("max(struct(reach, origin)).origin AS widest"), expr("count(*) AS degree")
    )
    limit = f"if(origin = widest, least(reach, degree + {top_k}), reach)"
    positions = join_spread(origins, author_stats, ["author_login"]).selectExpr(
        "author_login",
        "widest",
        f"explode(sequence(first, first + {limit} - 1)) AS position",
    )
    candidates = (
        join_spread(positions, scores, ["position"])
        .groupBy("author_login", "widest", "chart_place")
        .agg(expr("sum(if(origin = widest, 0, vote)) AS others"))
    )
    lookup = scores.selectExpr("origin AS widest", "chart_place", "vote")
    return join_spread(
        candidates, lookup, ["widest", "chart_place"], "left"
    ).selectExpr("author_login", "chart_place", "others + coalesce(vote, 0) AS vote")


def _popularity_fallbacks(seen: DataFrame, top_k: int) -> DataFrame:
    """Return popularity ranks that cover each author's ``top_k`` most popular unseen repositories.

    Each of these is within ``top_k`` ranks after the start of the ranking or a seen repository.
    """
    degrees = seen.groupBy("author_login").agg(expr("count(*) AS degree"))
    top_seen = join_spread(
        seen, degrees, ["author_login"], condition=f"chart_place < degree + {top_k}"
    )
    zero_ranks = degrees.selectExpr("author_login", "0L AS chart_place")
    start_ranks = top_seen.select(*zero_ranks.columns).union(zero_ranks)
    ranks_expr = (
        f"explode(sequence(chart_place + 1, chart_place + {top_k})) AS chart_place"
    )
    return start_ranks.selectExpr("author_login", ranks_expr)
