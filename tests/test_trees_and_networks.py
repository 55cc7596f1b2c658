"""Tests that compare the name tree and CIDR block jobs with brute-force implementations."""

import ipaddress
from collections import Counter
from contextlib import suppress
from functools import cache

from namesift.operators.name_tree import registered_domain_entropy
from namesift.plans.clients import network_entropy
from namesift.plans.name_tree import heavy_suffix_tree
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.tables import query, read_rows, to_spark


def test_hierarchical_heavy_hitters(spark, data_dir):
    names = filter(
        None, (plain.normalised(row["dns_qname"] or "") for row in read_rows(data_dir))
    )
    counts = Counter(tuple(name.split(".")) for name in names)
    unassigned_names, expected = set(counts), []
    for level in range(max(map(len, counts)), 0, -1):
        nodes = plain.group_by_key(
            counts, lambda name: name[-level:] if len(name) >= level else None
        )
        for node, subtree_names in nodes.items():
            residual_count = sum(
                counts[name] for name in subtree_names if name in unassigned_names
            )
            if residual_count * 200 >= counts.total():
                expected.append(
                    (
                        ".".join(node),
                        level,
                        residual_count,
                        sum(map(counts.get, subtree_names)),
                    )
                )
                unassigned_names -= set(subtree_names)
    assert_same_rows(heavy_suffix_tree(spark, data_dir), expected)


def test_wildcard_matches_one_label_anywhere_in_rule(spark):
    rules = ["s3.*.cloud", "*.*.deep", "!city.*.deep", "gov.*", "a*.test"]
    expected_domains = {
        "w.shop.s3.eu.cloud": "shop.s3.eu.cloud",
        "w.shop.s4.eu.cloud": "eu.cloud",
        "w.shop.a.b.deep": "shop.a.b.deep",
        "w.city.b.deep": "city.b.deep",
        "w.tax.gov.any": "tax.gov.any",
        "w.shop.ab.test": "ab.test",
    }
    rules_df = to_spark(spark, [{"rule_text": rule} for rule in rules], "suffix_rules")
    scores_df = registered_domain_entropy(
        to_spark(spark, list(map(query, expected_domains))), rules_df
    )
    assert_same_rows(
        scores_df, [(domain, 1, 1, 0.0) for domain in expected_domains.values()]
    )


def test_network_entropy(spark, data_dir):
    blocks = {}
    for row in read_rows(data_dir, "networks"):
        with suppress(ValueError):
            if "/" in (row["cidr"] or ""):
                blocks[tuple(row.values())] = ipaddress.ip_network(
                    row["cidr"], strict=False
                )

    @cache
    def match_longest_prefix(src: str | None) -> tuple:
        with suppress(ValueError):
            matching_keys = [
                key
                for key, block in blocks.items()
                if ipaddress.ip_address(src) in block
            ]
            return min(matching_keys, key=lambda key: (-blocks[key].prefixlen, key[0]))
        return None, None, None

    queries = [row for row in read_rows(data_dir) if row["dns_is_response"] is False]
    queries_with_qname = [row for row in queries if row["dns_qname"] is not None]
    expected = [
        (
            *network,
            len(group),
            len({row["src"] for row in group} - {None}),
            plain.entropy(row["dns_qname"] for row in group),
        )
        for network, group in plain.group_by_key(
            queries_with_qname, lambda row: match_longest_prefix(row["src"])
        ).items()
    ]
    assert len(expected) > 4
    assert_same_rows(network_entropy(spark, data_dir), expected)
