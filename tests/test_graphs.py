"""Tests for PageRank and connected components against reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from postledger.operators.components import connected_components
from postledger.operators.pagerank import pagerank
from postledger.plans.engagement.links import link_importance
from postledger.plans.engagement.networks import recipient_ip_clusters
from postledger.sources.workspace import create_local_df
from postledger.statements import load_statement
from tests.support.builders import read_table
from tests.support.results import collect_as_dict, rows, sql, values


def solve_pagerank(nodes, weights):
    index = {node: position for position, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transitions[index[source], index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport),
            strict=True,
        )
    )


def find_connected_components(edges):
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for edge in edges:
        merged = set().union(*(components.get(node, {node}) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize("edges_per_slot", [10_000, 3])
def test_pagerank_converges_regardless_of_edge_partitioning(spark, edges_per_slot):
    rng = random.Random(0)
    nodes = [f"n{i}" for i in range(50)]
    weights = Counter(
        (rng.choice(nodes[:35]), rng.choice(nodes[:45] + 20 * ["n0"]))
        for _ in range(400)
    )
    scores = pagerank(
        create_local_df(spark, [(node,) for node in nodes], "node string"),
        create_local_df(
            spark,
            [(*edge, weight) for edge, weight in weights.items()],
            "source string, target string, weight bigint",
        ),
        edges_per_slot=edges_per_slot,
    )
    assert collect_as_dict(scores, "node", "score") == pytest.approx(
        solve_pagerank(nodes, weights), abs=1e-9
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_link_importance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    clicks_by_email = defaultdict(list)
    for row in read_table(data_dir, "mail_events_daily"):
        path = (row["url"] or "").partition("?")[0]
        if row["event"] == "click" and row["email"] is not None and path:
            clicks_by_email[row["email"]].append((row["timestamp"], path))
    weights = Counter(
        (prev_click[1], click[1])
        for clicks in clicks_by_email.values()
        for prev_click, click in pairwise(sorted(clicks))
        if prev_click[1] != click[1]
        and click[0] - prev_click[0] <= timedelta(minutes=30)
    )
    paths = sorted({path for clicks in clicks_by_email.values() for _, path in clicks})

    actual = link_importance(spark, data_dir).toArrow()
    assert collect_as_dict(actual, "url_path", "score") == pytest.approx(
        solve_pagerank(paths, weights)
    )
    assert collect_as_dict(actual, "url_path", "in_weight") == {
        path: sum(weight for edge, weight in weights.items() if edge[1] == path)
        for path in paths
    }


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_handles_long_chains_across_partitions(
    spark, as_if_large, shuffled
):
    chain = random.Random(0).sample(range(400), 400) if shuffled else range(400)
    edges = [
        *pairwise(chain),
        *((900, leaf) for leaf in range(800, 850)),
        (7, 7),
        (999, 999),
    ]
    actual = connected_components(create_local_df(spark, edges, "a int, b int"))
    expected = {
        node: min(members)
        for node, members in find_connected_components(edges).items()
        if node != min(members)
    }
    assert collect_as_dict(actual, "node", "component") == expected


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_recipient_ip_clusters(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    addresses_by_ip = defaultdict(set)
    for row in rows(
        sql(
            data_dir, f"SELECT event, email, ip FROM ({load_statement('event_copies')})"
        )
    ):
        address = (row["email"] or "").strip(" ").lower()
        if row["event"] in ("open", "click") and row["ip"] and address:
            addresses_by_ip[row["ip"]].add(address)
    singletons = [
        [address] for addresses in addresses_by_ip.values() for address in addresses
    ]
    components = find_connected_components(
        singletons
        + [addresses for addresses in addresses_by_ip.values() if len(addresses) <= 20]
    )

    actual = values(
        recipient_ip_clusters(spark, data_dir), "address", "cluster_id", "cluster_size"
    )
    assert actual == sorted(
        (address, min(members), len(members)) for address, members in components.items()
    )
