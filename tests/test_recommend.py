"""Test recommendations against brute-force random walk probabilities on synthetic data."""

import random
from collections import Counter, defaultdict
from datetime import date
from math import sqrt

from forgeboard.learning.recommend import recommend
from forgeboard.operators.frames import create_local_df
from tests.support import collect_sorted


def recommend_brute_force(edges):
    repos_by_author = defaultdict(set)
    authors_by_repo = defaultdict(list)
    for repo, author in edges:
        repos_by_author[author].add(repo)
    for repo, author in edges:
        if len(repos_by_author[author]) > 1:
            authors_by_repo[repo].append(author)
    transition_probs = defaultdict(Counter)
    for source, authors in authors_by_repo.items():
        for author in authors:
            for repo in repos_by_author[author]:
                transition_probs[source][repo] += (
                    1 / len(authors) / len(repos_by_author[author])
                )
    # Every commit is one half-life old, so its time-decayed weight is 1/2.
    activity = {
        repo: count / 2 for repo, count in Counter(repo for repo, _ in edges).items()
    }
    for author, seen in sorted(repos_by_author.items()):
        scores = Counter()
        for source in seen:
            for repo, probability in transition_probs[source].items():
                scores[repo] += sqrt(probability) * activity[repo]
        unseen = activity.keys() - seen
        ranked = sorted(
            unseen, key=lambda repo: (-round(scores[repo], 9), -activity[repo], repo)
        )
        yield from ((author, rank, repo) for rank, repo in enumerate(ranked[:10], 1))


def test_recommend_matches_brute_force_with_high_degree_nodes(spark):
    rng = random.Random(0)
    edges = {("crowded", f"author{n}") for n in range(300)}
    edges |= {("popular", f"author{n}") for n in range(200, 400)}
    edges |= {
        (f"repo{rng.randrange(250)}", f"author{rng.randrange(450)}") for _ in range(700)
    }
    edges |= {(f"repo{n}", "busy") for n in range(100, 300)} | {("apart", "loner")}
    commits = create_local_df(
        spark, "repo_id string, author_login string", sorted(edges)
    )
    commits = commits.selectExpr("*", "timestamp_ntz'2023-11-02' AS author_date")
    assert collect_sorted(recommend(commits, date(2024, 1, 1))) == list(
        recommend_brute_force(edges)
    )
