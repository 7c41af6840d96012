import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests import plain
from tests.helpers import assert_same_rows, create_df, settings, read_table_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_corpus, create_edge_case_corpus
from tillworks.llm import queries
from tillworks.llm.pigeonring import ALL_BITS, Pigeonring, find_hamming_edges
from tillworks.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    simhash_fingerprints,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    bits = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    links = [(node, None) for node in nodes] + [
        (node, edge) for edge in map(tuple, edges) for node in edge
    ]
    return {node: component_id for node, component_id, *_ in plain.groups(links)}


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def flip_random_bits(rng, value, n_bits, bit_positions=range(64)):
    unsigned = value % 2**64 ^ sum(
        1 << bit for bit in rng.sample(bit_positions, n_bits)
    )
    return unsigned - 2**64 * (unsigned >> 63)


def test_fingerprints_match_reference_on_edge_case_texts(spark):
    actual = (
        simhash_fingerprints(create_edge_case_corpus(spark, "fingerprint"))
        .select("doc.doc_id", "fingerprint")
        .collect()
    )
    expected = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        [(doc_id, fingerprint % 2**64) for doc_id, fingerprint in actual], expected
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 6])
def test_chain_budgets_accept_exactly_the_pairs_within_max_distance(max_distance):
    rng = random.Random(2)
    ring = Pigeonring(max_distance)
    chain_masks = ring.chain_masks(
        np.full(ring.n_segments, ALL_BITS), np.arange(ring.n_segments)
    )
    for n_bits in [max_distance, max_distance + 1] * 1000:
        chain_distances = np.bitwise_count(
            (chain_masks & flip_random_bits(rng, 0, n_bits)).view(np.uint64)
        )
        assert (chain_distances <= ring.budgets).all(axis=1).any() == (
            n_bits <= max_distance
        )


@pytest.mark.parametrize(("max_distance", "max_bucket"), [(2, 12), (3, 1024)])
def test_components_match_brute_force_regardless_of_bucket_splits(
    spark, max_distance, max_bucket
):
    rng = random.Random(3)
    dense_cluster = {
        flip_random_bits(rng, -1, rng.randrange(9), range(40, 64)) for _ in range(300)
    }
    small_clusters = {
        flip_random_bits(rng, 0x1234567 * cluster_id, rng.randrange(4))
        for cluster_id in range(60)
        for _ in range(5)
    }
    fingerprints = sorted(dense_cluster | small_clusters)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        edges = find_hamming_edges(
            create_df(spark, zip(fingerprints * 2), "fingerprint bigint"),
            max_distance,
            max_bucket,
        ).collect()
    close_pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and hamming_distance(a, b) <= max_distance
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, close_pairs
    )


def test_keeps_one_unchanged_row_per_edge_case_group(spark):
    docs = create_edge_case_corpus(spark, "kept", "fingerprint")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 4, 6, 6, None, -7, 2**62, 8]
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_corpus(spark, [])).isEmpty()


def test_query_matches_all_pairs_comparison(spark, shop_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_table_rows(shop_dir, "documents")
    }
    component_ids = reference_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in range(a)
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
        ],
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_same_rows(
        queries.near_duplicates(spark, shop_dir).select(
            "doc_id", "fingerprint", "component_id"
        ),
        expected,
    )
