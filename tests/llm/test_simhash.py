import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    lowercase_ascii,
    sort_rows,
    odd_rows,
    generate_text,
    read_table_rows,
    split_on_whitespace,
)
from tillcast.llm import jobs
from tillcast.llm.components import connected_components
from tillcast.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicates,
)
from tillcast.session import session_settings
from tillcast.sources.literals import create_literal_df


def fingerprint(text):
    words = split_on_whitespace(lowercase_ascii(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_component_roots(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def brute_force_edges(fingerprints):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= 4
    ]


def brute_force_clusters(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    roots = find_component_roots(
        set(fingerprints), brute_force_edges(set(fingerprints))
    )
    cluster_sizes = Counter(roots[fp] for fp in fingerprints)
    min_doc_ids = {}
    for doc_id, fp in sort_rows(
        zip((doc_id for doc_id, _ in rows), fingerprints, strict=True)
    ):
        if min_doc_ids.get(roots[fp]) is None:
            min_doc_ids[roots[fp]] = doc_id
    return [
        (row[0], fp, min_doc_ids[roots[fp]], cluster_sizes[roots[fp]])
        for row, fp in zip(rows, fingerprints, strict=True)
    ]


def test_job_matches_brute_force(spark, medium_dir):
    expected = brute_force_clusters(
        read_table_rows(medium_dir, "documents", "doc_id", "text")
    )
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    actual = collect_sorted_rows(jobs.near_duplicate_groups(spark, medium_dir))
    assert actual == sort_rows(
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id, _ in expected
    )


def test_edge_case_rows_match_brute_force_and_dedup_keeps_one_per_cluster(spark):
    rows = [
        *odd_rows(),
        *(
            (doc_id, f"{generate_text(0, 900)} {generate_text(doc_id, 4)}")
            for doc_id in range(1, 40)
        ),
    ]
    rows += [
        (50, "Two Words"),
        (51, "two\twords"),
        (52, "five words give two shingles"),
    ]
    docs_df = documents(spark, rows)
    expected = brute_force_clusters(rows)
    actual = collect_sorted_rows(
        near_duplicates(docs_df), "doc_id", "fingerprint", "component_id", "group_size"
    )
    assert sort_rows(
        (doc_id, fp % 2**64, *cluster) for doc_id, fp, *cluster in actual
    ) == sort_rows(expected)
    deduped_df = drop_near_duplicates(docs_df)
    deduped_clusters = brute_force_clusters(
        collect_sorted_rows(deduped_df, "doc_id", "text")
    )
    fingerprints = {row[1] for row in expected}
    assert len(deduped_clusters) == len(
        set(
            find_component_roots(fingerprints, brute_force_edges(fingerprints)).values()
        )
    )
    assert {size for *_, size in deduped_clusters} == {1}
    assert {row[0] for row in deduped_clusters} == {row[2] for row in expected}
    assert_columns_preserved(deduped_df, docs_df)


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(0)
    fingerprints = {rng.getrandbits(64) for _ in range(150)}
    fingerprints |= {
        fp ^ sum(1 << bit for bit in rng.sample(range(64), distance))
        for fp in fingerprints
        for distance in (4, 5)
    }
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(64), 5)) for _ in range(400)
    }
    fingerprints = {fp - 2**63 for fp in fingerprints}
    fingerprints_df = create_literal_df(spark, zip(fingerprints), "fingerprint long")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        edges = collect_sorted_rows(
            link_fingerprints(fingerprints_df, SimHashSettings(bucket_rows=32))
        )
    assert find_component_roots(fingerprints, edges) == find_component_roots(
        fingerprints, brute_force_edges(fingerprints)
    )


def test_connected_components_handles_paths_stars_and_cycles(spark):
    path_nodes = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, leaf) for leaf in range(100, 900)),
    ]
    edges += [(1000, 1000), (1001, 1002), (1002, 1001)]
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    actual = collect_sorted_rows(
        connected_components(create_literal_df(spark, edges, "a long, b long"))
    )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_settings_reject_bucket_rows_below_minimum():
    with pytest.raises(ValueError):
        SimHashSettings(bucket_rows=8)
