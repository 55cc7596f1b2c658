"""Test the graph jobs against reference implementations and on pathological graphs."""

import random
from itertools import combinations, pairwise
from statistics import fmean

import pytest

from namesift.operators import similarity
from namesift.operators.components import connected_components
from namesift.operators.infrastructure import resolve_alias_chains
from namesift.operators.suspicion import propagate_suspicion
from namesift.plans import graphs
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows


def reference_components(edges) -> set[frozenset]:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        smaller, larger = sorted((components[a], components[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return set(
        map(
            frozenset,
            {id(component): component for component in components.values()}.values(),
        )
    )


def reference_suspicion_scores(
    edges: set[tuple], blocked_domains: set[str], iterations: int = 10
) -> list[tuple]:
    edges_by_client = plain.group_by_key(edges, lambda edge: edge[0])
    edges_by_domain = plain.group_by_key(edges, lambda edge: edge[1])
    scores = {domain: float(domain in blocked_domains) for domain in edges_by_domain}
    for _ in range(iterations):
        client_scores = {
            src: fmean(scores[domain] for _, domain in client_edges)
            for src, client_edges in edges_by_client.items()
        }
        for domain in edges_by_domain.keys() - blocked_domains:
            scores[domain] = 0.85 * fmean(
                client_scores[src] for src, _ in edges_by_domain[domain]
            )
    return [
        (domain, domain in blocked_domains, len(edges_by_domain[domain]), score)
        for domain, score in scores.items()
    ]


def test_shared_address_components(spark, data_dir):
    edges = {
        (("domain", plain.domain(answer["rname"])), ("address", answer["rdata"]))
        for row in read_rows(data_dir)
        for answer in filter(None, row["dns_answers"] or ())
        if answer["rtype"] in (1, 28) and answer["rdata"] is not None
        if plain.domain(answer["rname"])
    }
    expected = []
    for component in reference_components(edges):
        domains = [value for node_type, value in component if node_type == "domain"]
        expected += [
            (domain, min(domains), len(domains), len(component) - len(domains))
            for domain in domains
        ]
    assert_same_rows(graphs.shared_address_components(spark, data_dir), expected)


def test_connected_components_across_partitions(spark, as_on_a_cluster):
    rng = random.Random(3)
    edges = list(pairwise(f"chain{n:04d}" for n in range(700)))
    edges += [("hub", f"spoke{n}") for n in range(500)] + [("alone", "alone")]
    edges += [(f"r{rng.randrange(600)}", f"r{rng.randrange(600)}") for _ in range(300)]
    edges_df = spark.createDataFrame(edges, "a string, b string").repartition(8)

    rows_by_root = plain.group_by_key(
        connected_components(edges_df).collect(), lambda row: row.root
    )

    assert sum(map(len, rows_by_root.values())) == len(
        {node for edge in edges for node in edge}
    )
    assert {
        frozenset(row.node for row in rows) for rows in rows_by_root.values()
    } == reference_components(edges)


def test_resolves_long_alias_chains_and_detects_cycles(spark):
    chain_edges = [(f"c{n}", f"c{n - 1}") for n in range(1, 70)]
    cycle_edges = [
        (f"o{k}-{n}", f"o{k}-{(n + 1) % k}") for k in (1, 2, 7) for n in range(k)
    ]
    unresolvable_edges = [*cycle_edges, ("into", "towards"), ("towards", "o7-3")]

    resolved_df = resolve_alias_chains(
        spark.createDataFrame(
            chain_edges + unresolvable_edges, "alias string, target string"
        )
    )

    expected = [
        (*edge, "c0", hops, False) for hops, edge in enumerate(chain_edges, start=1)
    ]
    assert_same_rows(
        resolved_df,
        expected + [(*edge, None, None, True) for edge in unresolvable_edges],
    )


def test_suspicion_scores_match_reference(spark, data_dir):
    edges = {
        (row["src"], plain.domain(row["dns_qname"]))
        for row in read_rows(data_dir)
        if row["dns_is_response"] is False
    }
    blocked_domains = {
        plain.normalised(entry["listed_name"] or "")
        for entry in read_rows(data_dir, "domain_lists")
        if entry["list_kind"] == "block"
    }
    expected = reference_suspicion_scores(
        {edge for edge in edges if None not in edge}, blocked_domains
    )
    assert_same_rows(graphs.suspicion_spread(spark, data_dir), expected)


@pytest.fixture
def campaign_links() -> set[tuple[str, str]]:
    """Return (client, domain) edges sampled from a few client sets, plus two shared gateways."""
    rng = random.Random(8)
    edges = set()
    for campaign_id, size in enumerate([3, 4, 5, 6, 9, 30, 400]):
        infected_clients = rng.sample(range(900), size)
        for domain_id in range(14):
            clients = [client for client in infected_clients if rng.random() < 0.8] + [
                -1,
                -2,
                rng.randrange(900),
            ]
            clients = clients[:-1] if domain_id % 2 else clients
            edges |= {
                (str(client), f"d{campaign_id}-{domain_id}") for client in clients
            }
    return edges


def test_suspicion_with_sharded_nodes(
    spark, campaign_links, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr("namesift.operators.suspicion.LINKS_PER_SHARD", 7)
    edges_df = spark.createDataFrame(list(campaign_links), "src string, domain string")
    blocked_df = spark.createDataFrame(
        [("d6-0",), ("d0-1",), ("unseen",)], "domain string"
    )
    scores_df = propagate_suspicion(edges_df, blocked_df, iterations=3)
    assert_same_rows(
        scores_df,
        reference_suspicion_scores(campaign_links, {"d6-0", "d0-1"}, iterations=3),
    )


@pytest.mark.parametrize("least", [0.3, 0.6, 0.75, 1.0])
def test_finds_all_pairs_meeting_jaccard_threshold(
    spark, campaign_links, monkeypatch, least
):
    monkeypatch.setattr(similarity, "DOMAINS_PER_SHARD", 5)
    client_sets = {
        domain: {src for src, _ in domain_edges}
        for domain, domain_edges in plain.group_by_key(
            campaign_links, lambda edge: edge[1]
        ).items()
        if len(domain_edges) >= 5
    }
    pairs = [
        (
            a,
            b,
            shared_count := len(client_sets[a] & client_sets[b]),
            shared_count / len(client_sets[a] | client_sets[b]),
        )
        for a, b in combinations(sorted(client_sets), 2)
    ]
    expected = [pair for pair in pairs if pair[3] >= least]

    edges_df = spark.createDataFrame(list(campaign_links), "src string, domain string")
    assert expected
    assert_same_rows(
        similarity.find_similar_domains(edges_df, least, miss_rate=1e-7), expected
    )


def test_lsh_collisions_are_rare_when_domains_share_few_resolvers(spark, monkeypatch):
    monkeypatch.setattr(similarity, "CLIENTS_PER_SHARD", 3)
    rng = random.Random(0)
    client_sets = {
        f"d{domain_id:04d}": set(rng.sample(range(60), 8)) for domain_id in range(1500)
    }
    client_sets |= {
        f"twin-{domain}": {*sorted(client_sets[domain])[2:], 60, 61}
        for domain in sorted(client_sets)[:100]
    }
    pairs = [
        (
            a,
            b,
            shared_count := len(client_sets[a] & client_sets[b]),
            shared_count / (16 - shared_count),
        )
        for a, b in combinations(sorted(client_sets), 2)
    ]
    expected = {pair for pair in pairs if pair[3] >= 0.6}
    rows = [
        (str(src), domain, 8)
        for domain, clients in client_sets.items()
        for src in clients
    ]
    edges_df = spark.createDataFrame(rows, "src string, domain string, size long")

    actual = set(similarity.find_similar_domains(edges_df.drop("size")).collect())

    assert actual <= expected and len(actual) >= 0.95 * len(expected) >= 95
    signatures_df = similarity._compute_minhash_signatures(
        edges_df, *similarity._choose_lsh_params(0.6, similarity.MISS_RATE)
    )
    assert similarity._find_bucket_collisions(signatures_df).count() < 0.02 * len(pairs)
