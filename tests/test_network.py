"""Test the graph algorithms on adversarial inputs."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from forgeboard.network import queries, similarity, sql
from forgeboard.network.centrality import k_core, pagerank
from forgeboard.network.communities import detect_communities
from forgeboard.network.components import contract_edges, apply_merge_steps
from forgeboard.network.links import build_indexed_network
from forgeboard.network.similarity import find_most_similar
from forgeboard.operators.frames import create_local_df
from tests.support import collect_sorted, fetch_sql_rows


@pytest.fixture
def graph(spark):
    return lambda edges: create_local_df(
        spark, "repo_id string, author_login string", sorted(edges)
    )


def complete(repos, authors):
    return set(product(repos, authors))


@pytest.mark.parametrize(("min_shared", "few_hubs"), [(1, 6), (2, 6), (1, 2), (2, 2)])
def test_similarity_with_hubs_matches_brute_force_jaccard(
    graph, monkeypatch, min_shared, few_hubs
):
    monkeypatch.setattr(similarity, "_FEW_HUBS", few_hubs)
    rng = random.Random(2)
    repos = [f"r{i:02}" for i in range(40)]
    degrees = [40, 30, 20, 12, *rng.choices([1, 2, 3, 4], k=50)]
    edges = {
        (repo, f"a{n}") for n, k in enumerate(degrees) for repo in rng.sample(repos, k)
    }
    authors_by_repo = {
        repo: {author for other, author in edges if other == repo} for repo in repos
    }

    expected = []
    for repo, authors in authors_by_repo.items():
        candidates = sorted(
            (
                -len(authors & other_authors) / len(authors | other_authors),
                other,
                len(authors & other_authors),
            )
            for other, other_authors in authors_by_repo.items()
            if other != repo and len(authors & other_authors) >= min_shared
        )
        for rank, (neg_jaccard, other, shared_count) in enumerate(
            candidates[:3], start=1
        ):
            expected.append((repo, rank, other, shared_count, -neg_jaccard))
    assert (
        collect_sorted(find_most_similar(graph(edges), 3, min_shared, hub_size=4))
        == expected
    )


def test_candidate_pairs_scale_linearly_with_many_hubs(graph, monkeypatch):
    candidate_counts = []
    original_shared_links = similarity._shared_links

    def spy_shared_links(pairs, links):
        candidate_counts.append(pairs.count())
        return original_shared_links(pairs, links)

    monkeypatch.setattr(similarity, "_shared_links", spy_shared_links)
    rng = random.Random(1)
    hubs = [f"hub{i}" for i in range(40)]
    for size in (4000, 8000):
        find_most_similar(
            graph((f"r{n}", hub) for n in range(size) for hub in rng.sample(hubs, 3))
        )
    assert candidate_counts[0] <= 24 * 4000
    assert candidate_counts[1] <= 2.2 * candidate_counts[0]


def test_star_graph_contracts_in_two_steps(spark):
    assert (
        len(contract_edges(spark.range(1000).selectExpr("id AS a", "500L AS b"))) == 2
    )


def test_long_path_graph_contracts_in_few_steps(spark):
    steps = contract_edges(spark.range(299).selectExpr("id AS a", "id + 1 AS b"))
    assert len(steps) <= 12
    assert apply_merge_steps(spark.range(301), "id", steps).distinct().count() == 2


@pytest.mark.parametrize("iterations", [3, 6])
def test_pagerank_matches_synchronous_power_iteration(graph, iterations):
    edges = complete("xy", "ab") | {("x", "x"), ("z", "x"), ("alone", "c")}
    adjacency = defaultdict(list)
    for repo, author in edges:
        adjacency["repo", repo].append(("author", author))
        adjacency["author", author].append(("repo", repo))
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(scores)
            + 0.85 * sum(scores[n] / len(adjacency[n]) for n in neighbours)
            for node, neighbours in adjacency.items()
        }
    actual = dict(
        collect_sorted(
            pagerank(build_indexed_network(graph(edges)), iterations),
            "repo_id",
            "influence",
        )
    )
    assert actual == pytest.approx(
        {name: v for (kind, name), v in scores.items() if kind == "repo"}
    )


def test_k_core_prunes_until_convergence(graph):
    periphery = (
        complete(["t1"], ["a", "u", "v"])
        | complete(["t2"], "buv")
        | complete(["t3"], "uvw")
    )
    edges = complete("xyz", "abc") | periphery | {("x", "w")}
    assert collect_sorted(k_core(graph(edges))) == [
        ("x", 3, 4),
        ("y", 3, 3),
        ("z", 3, 3),
    ]


def test_detects_planted_communities_despite_inter_community_edges(graph):
    rng, edges = random.Random(4), set()
    for group, next_group in zip("pqrs", "qrsp"):
        names = [f"{group}{i}" for i in range(8)]
        edges |= {edge for edge in sorted(complete(names, names)) if rng.random() < 0.7}
        edges.add((f"{group}0", f"{next_group}1"))
    actual = collect_sorted(
        detect_communities(build_indexed_network(graph(edges))).drop(
            "authors", "authors_inside"
        )
    )
    assert actual == [
        (f"{group}{n}", f"{group}0", 8, 8) for group in "pqrs" for n in range(8)
    ]


def test_communities_have_high_modularity(spark, sample_dir):
    degrees = Counter(repo for repo, _ in fetch_sql_rows(sql.LINKS, sample_dir))
    members = queries.repository_communities(spark, sample_dir).collect()
    assert sorted((row.repo_id, row.authors) for row in members) == sorted(
        degrees.items()
    )

    volumes = Counter()
    for row in members:
        volumes[row.community_id] += row.authors / degrees.total()
    internal_edge_fraction = (
        sum(row.authors_inside for row in members) / degrees.total()
    )
    assert internal_edge_fraction - sum(volume**2 for volume in volumes.values()) > 0.5
