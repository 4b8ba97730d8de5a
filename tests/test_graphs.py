"""Test graph algorithms against Python reference implementations on small edge-case graphs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from tests.builders import comments, write_archive
from tests.comparison import assert_same_rows
from threadmill.graph import cores
from threadmill.graph.trees import comment_depths, comment_subtree_sizes
from threadmill.queries.graphs import (
    mutual_reply_components,
    reply_communities,
    reply_core_numbers,
    user_influence_rank,
)

# Self-replies and replies involving a deleted or missing author must not affect the results.
INVALID_EDGES = [
    ("u1", "u1"),
    ("u1", "[deleted]"),
    ("[deleted]", "u1"),
    ("", "u2"),
    ("u2", None),
]


@pytest.fixture
def analyse(spark, tmp_path):
    """Return a function that runs a query on (reply author, parent comment author) pairs."""

    def run_query(query, replies):
        rows = []
        for n, (source, target) in enumerate([*replies, *INVALID_EDGES]):
            rows.append({"id": f"q{n}", "author": target})
            rows.append({"id": f"a{n}", "author": source, "parent_id": f"t1_q{n}"})
        duplicate = {"id": "a0", "author": "impostor", "parent_id": "t1_q0"}
        rows += [duplicate, duplicate | {"id": None}]
        return query(spark, write_archive(tmp_path, forum_comments=rows)).collect()

    return run_query


def make_symmetric_edges(pairs):
    return [edge for a, b in pairs for edge in ((a, b), (b, a))]


def random_pairs(users, count, seed=0):
    rng = random.Random(seed)
    return [tuple(rng.sample(users, 2)) for _ in range(count)]


def names(prefix, count):
    return [f"{prefix}{n}" for n in range(count)]


@pytest.fixture(scope="module")
def parents():
    """Return parent IDs for a long chain, a wide tree, orphans, three cycles and a path into a cycle."""
    rng = random.Random(0)
    parent_ids = {
        "c0": "t3_p",
        "b0": "t1_missing",
        "alone": None,
        "": "t3_",
        "under": "t1_",
    }
    parent_ids |= {child: f"t1_{parent}" for parent, child in pairwise(names("c", 70))}
    parent_ids |= {f"b{n}": f"t1_b{rng.randrange(n)}" for n in range(1, 100)}
    for length in (1, 2, 5):
        cycle = names(f"loop{length}_", length)
        parent_ids |= {
            child: f"t1_{parent}" for parent, child in pairwise([*cycle, cycle[0]])
        }
    tail = ["loop5_0", *names("tail", 9)]
    return parent_ids | {child: f"t1_{parent}" for parent, child in pairwise(tail)}


@pytest.fixture(scope="module")
def forest(spark, parents):
    rng = random.Random(1)
    link_ids = ["t3_p"] * 5 + ["t3_q", None]
    rows = [
        {"id": n, "parent_id": p, "link_id": rng.choice(link_ids)}
        for n, p in parents.items()
    ]
    rng.shuffle(rows)
    return comments(
        spark, [*rows, {"id": "c5", "parent_id": "t3_p"}, {"parent_id": "t1_c0"}]
    )


@pytest.fixture(params=[1, 40, 10_000], ids="batches of {}".format)
def any_batch_size(request, settings, like_a_cluster):
    """Vary the Arrow batch size, from all work done by joins to nearly all done in one batch."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(request.param)})


def get_ancestor_chain(node, parents):
    chain = [node]
    while (parent_id := parents[chain[-1]] or "").startswith("t1_") and parent_id[
        3:
    ] in parents:
        if parent_id[3:] in chain:
            return None
        chain.append(parent_id[3:])
    return chain


def test_depths(forest, parents, any_batch_size):
    def build_expected_row(node):
        if not (chain := get_ancestor_chain(node, parents)):
            return node, "demo", None, None, "loop"
        is_rooted = (parents[chain[-1]] or "").startswith("t3_")
        return (
            node,
            "demo",
            chain[-1],
            len(chain) - 1,
            "rooted" if is_rooted else "orphaned",
        )

    assert_same_rows(comment_depths(forest).collect(), map(build_expected_row, parents))


def test_subtree_sizes(forest, parents, any_batch_size):
    subtree_depths = defaultdict(list)
    for node in parents:
        for depth, ancestor in enumerate(get_ancestor_chain(node, parents) or []):
            subtree_depths[ancestor].append(depth)
    expected = [
        (n, "demo", d.count(1), len(d) - 1, max(d)) for n, d in subtree_depths.items()
    ]
    assert_same_rows(comment_subtree_sizes(forest).collect(), expected)


def test_influence_matches_twenty_iterations_of_weighted_pagerank(analyse):
    replies = [*random_pairs(names("u", 12), 60), ("u0", "silent"), ("ignored", "u1")]
    users = {u for pair in replies for u in pair}
    out_degree = Counter(source for source, _ in replies)
    rank = dict.fromkeys(users, 1 / len(users))
    for _ in range(20):
        contributions = dict.fromkeys(
            users, sum(rank[u] for u in users - set(out_degree)) / len(users)
        )
        for source, target in replies:
            contributions[target] += rank[source] / out_degree[source]
        rank = {user: 0.15 / len(users) + 0.85 * contributions[user] for user in users}

    in_degree = Counter(target for _, target in replies)
    result = analyse(user_influence_rank, replies)
    assert_same_rows(result, [(user, rank[user], in_degree[user]) for user in users])


def test_components_span_long_chains_and_ignore_one_way_replies(
    analyse, any_batch_size
):
    chain, leaves = names("c", 120), names("leaf", 30)
    random.Random(0).shuffle(chain)
    mutual_edges = make_symmetric_edges(
        [*pairwise(chain), *(("star", leaf) for leaf in leaves), ("x", "y")]
    )
    degrees = Counter(source for source, _ in mutual_edges)
    expected = [
        (user, min(component), len(component), degrees[user])
        for component in (chain, ["star", *leaves], ["x", "y"])
        for user in component
    ]
    replies = [*mutual_edges, ("x", "y"), ("star", "c0"), ("lonely", "x")]
    assert_same_rows(analyse(mutual_reply_components, replies), expected)


def test_core_numbers_match_peeling_algorithm(analyse):
    pairs = [*random_pairs(names("u", 40), 90), *combinations(names("u", 7), 2)]
    edges = set(make_symmetric_edges([*pairs, *pairwise(["u0", *names("tail", 8)])]))
    degrees = Counter(source for source, _ in edges)
    core_numbers = {}
    k = 0
    while len(core_numbers) < len(degrees):
        remaining_degrees = Counter(
            a for a, b in edges if a not in core_numbers and b not in core_numbers
        )
        min_degree_user = min(
            degrees.keys() - core_numbers, key=lambda user: remaining_degrees[user]
        )
        core_numbers[min_degree_user] = k = max(k, remaining_degrees[min_degree_user])

    result = analyse(reply_core_numbers, sorted(edges))
    assert_same_rows(
        result, [(user, degrees[user], core_numbers[user]) for user in degrees]
    )


def test_core_numbers_converge_quickly_on_long_chain(analyse, monkeypatch):
    calls, original_h_index = [], cores._h_index
    monkeypatch.setattr(
        cores, "_h_index", lambda values: calls.append(1) or original_h_index(values)
    )
    chain, cycle = names("c", 10_000), names("r", 30)
    result = analyse(
        reply_core_numbers, make_symmetric_edges(pairwise([*chain, *cycle, cycle[0]]))
    )
    expected = dict.fromkeys(chain, 1) | dict.fromkeys(cycle, 2)
    assert {row.author: row.core_number for row in result} == expected and len(
        calls
    ) < 12


def test_community_detection_recovers_synthetic_groups(analyse, like_a_cluster):
    groups = [names(prefix, 12) for prefix in "abcd"]
    replies = [
        pair
        for seed, group in enumerate(groups)
        for pair in random_pairs(group, 150, seed)
    ]
    replies += random_pairs([user for group in groups for user in group], 20)
    weights = Counter(user for pair in replies for user in pair)
    expected = [
        (user, weights[user], min(group), 12) for group in groups for user in group
    ]
    assert_same_rows(analyse(reply_communities, replies), expected)


@pytest.mark.parametrize(
    "analysis",
    [
        user_influence_rank,
        mutual_reply_components,
        reply_core_numbers,
        reply_communities,
    ],
)
def test_graph_without_edges_returns_no_rows(analyse, analysis):
    assert analyse(analysis, []) == []
