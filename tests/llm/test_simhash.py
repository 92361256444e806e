"""Tests comparing SimHash fingerprints, the trie self-join and connected components with brute force."""

import random
import re

import pytest

from runledger.llm import queries, simhash
from runledger.llm.components import connected_components
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, "Two WORDS", "a tie of two", generate_text(1, 60_000)]
        )
    )
    expected = [(doc_id, signed(corpus.compute_simhash(text))) for doc_id, text in rows]
    assert (
        collect_tuples(simhash.compute_fingerprints(make_documents_df(spark, rows)))
        == expected
    )


@pytest.mark.parametrize(
    "distance, task_keys", [(0, 1000), (3, 1000), (3, 40), (6, 1000)]
)
def test_trie_join_matches_all_pairs_comparison(scattered, distance, task_keys):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    fingerprints += [rng.getrandbits(12) << 36 for _ in range(60)]
    for _ in range(200):
        flipped_bits = rng.sample(range(64), rng.randint(0, distance + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    rng.shuffle(fingerprints)
    fingerprints_df = scattered.createDataFrame(
        list(enumerate(map(signed, fingerprints))), ["doc_id", "fingerprint"]
    )
    clustered_df = simhash.cluster_fingerprints(fingerprints_df, distance, task_keys)
    expected = corpus.find_hamming_components(dict(enumerate(fingerprints)), distance)
    assert dict(collect_tuples(clustered_df, "doc_id", "component_id")) == expected
    assert 20 < len(set(expected.values())) < len(fingerprints)


def test_connected_components_of_path_and_star_graphs(scattered):
    nodes = random.Random(0).sample(range(-150, 150), 300)
    edges = [
        *zip(nodes[:120], nodes[1:121]),
        *((nodes[200], node) for node in nodes[201:]),
    ]
    edges_df = scattered.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], ["node", "root"]
    )
    expected = corpus.find_connected_components(nodes, edges)
    assert collect_tuples(connected_components(edges_df)) == sorted(
        row for row in expected.items() if row[0] != row[1]
    )


def test_hub_with_largest_id_does_not_cause_partition_skew(scattered, written_plans):
    edges_df = scattered.range(600).selectExpr("1000L AS node", "id % 300 AS root")
    assert collect_tuples(connected_components(edges_df)) == [
        (node, 0) for node in [*range(1, 300), 1000]
    ]
    assert not any(
        re.search(r"\(node#\d+L, 3\), REPARTITION", plan) for _, plan in written_plans
    )


def test_deduplicate_keeps_one_row_per_component_with_all_columns(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    rows = [
        (5, text),
        (3, text.upper()),
        (3, text.upper()),
        (9, f"{text} more"),
        (7, other_text),
    ]
    rows += [(None, other_text), (11, None), (12, " ")]
    docs = corpus.with_conflicting_columns(make_documents_df(spark, rows))
    components = collect_tuples(simhash.near_duplicates(docs), "doc_id", "component_id")
    assert components == [
        (None, None),
        (3, 3),
        (3, 3),
        (5, 3),
        (7, 7),
        (9, 3),
        (11, 11),
        (12, 11),
    ]
    expected_df = docs.filter("doc_id IS NULL OR doc_id IN (3, 7, 11)").distinct()
    assert_same_rows(simhash.deduplicate(docs), expected_df)


def test_empty_table(spark):
    assert simhash.near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_query_matches_all_pairs_comparison_on_sample(spark, data_dir):
    fingerprints = {
        doc_id: corpus.compute_simhash(text)
        for doc_id, text in corpus.read_sample_texts(data_dir)
    }
    components = corpus.find_hamming_components(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert collect_tuples(queries.simhash_groups(spark, data_dir)) == expected
    assert len(set(components.values())) < len(fingerprints)
