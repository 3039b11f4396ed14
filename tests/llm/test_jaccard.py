import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadflow.llm import jaccard, queries
from roadflow.llm.jaccard import regions
from roadflow.llm.jaccard.frequencies import (
    FAN_OUT,
    Exchange,
    compute_frequency_levels,
    decode_frequency_levels,
)
from roadflow.llm.jaccard.metric import POINT_OVERHEAD, Point, JaccardSpace
from tests.llm.support import (
    documents,
    edge_case_documents,
    sort_rows,
    generate_text,
    stored,
    collect_sorted_tuples,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")
MEMBERS_SCHEMA = "region long, node long, size long, copies long, shingles array<long>, marks array<long>"


def reference_components(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return components


def brute_force_clusters(sets, percent):
    """Return each set's connected component and link count by comparing all pairs."""

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= percent * (len(a) + len(b) - overlap)

    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if is_similar(a, b)
    ]
    return reference_components(len(sets), edges), Counter(
        node for edge in edges for node in edge
    )


def clusters_from_links(n_nodes, links):
    link_counts = Counter()
    for link in links:
        link_counts[link.node] += link.n_links
    return (
        reference_components(n_nodes, [(link.node, link.anchor) for link in links]),
        +link_counts,
    )


def expected(rows, width=5, percent=75):
    tokenized_texts = [(row[1] or "").encode().lower().split() for row in rows]
    sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1)) if w}
        for w in tokenized_texts
    ]
    components, n_links = brute_force_clusters(sets, percent)
    component_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return sort_rows(
        (row[0], len(sets[i]), component_ids[i], n_links[i])
        for i, row in enumerate(rows)
    )


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["x", "y", ""])
    return " ".join(words)


def families(rng, n_sets):
    """Generate random sets that form overlapping clusters and a similarity chain."""
    sets = []
    for _ in range(n_sets):
        start = rng.choice([0, 0, 8, 25, 100, 200 + rng.randrange(60)])
        base_shingles = rng.sample(range(start, start + 40), 40 - rng.randrange(9))
        sets.append({*base_shingles, *rng.sample(range(500, 520), rng.randrange(4))})
    return sets


@pytest.mark.overlap
def test_query_matches_brute_force(spark, sample_dir):
    rows = stored(sample_dir, "documents", "doc_id", "text")
    assert collect_sorted_tuples(
        queries.near_copies(spark, sample_dir), *COLUMNS
    ) == expected(rows)


@pytest.mark.overlap
@pytest.mark.parametrize(
    "space",
    [
        JaccardSpace(),
        JaccardSpace(task_load=30 * POINT_OVERHEAD, leaf_points=4),
        JaccardSpace(50),
        JaccardSpace(100),
    ],
)
def test_edge_case_texts_match_brute_force(spark, space):
    rng = random.Random(1)
    chain_words = generate_text("chain", 400).split()
    boilerplate = generate_text("boilerplate", 60)
    texts = [
        apply_random_edits(generate_text("family", 90), rng, i % 5) for i in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 340, 5)]
    texts += [f"{boilerplate} {generate_text(i, i)}" for i in range(1, 30)]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "A b",
        "a\tB",
        "a b c",
        "É",
        "é",
        *["hot copy"] * 100,
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *edge_case_documents(),
        (9006, apply_random_edits(generate_text("long", 60_000), rng, 900)),
        (None, "a b"),
    ]
    result_df = jaccard.find_near_duplicates(documents(spark, rows), space=space)
    assert collect_sorted_tuples(result_df, *COLUMNS) == expected(
        rows, percent=space.percent
    )


@pytest.mark.overlap
def test_oversized_region_is_joined_using_only_pivots(spark):
    sets = families(random.Random(2), 400)
    members_df = spark.createDataFrame(
        [(0, i, len(s), 1, list(s), []) for i, s in enumerate(sets)], MEMBERS_SCHEMA
    )
    links = regions.join_regions(
        members_df, JaccardSpace(task_load=50 * POINT_OVERHEAD, leaf_points=4)
    ).collect()
    assert clusters_from_links(len(sets), links) == brute_force_clusters(sets, 75)


@pytest.mark.overlap
def test_deduplication_keeps_smallest_id_per_component(spark):
    text = generate_text(0, 100)
    docs_df = documents(
        spark,
        [(5, text), (3, text + " x"), (3, text + " x"), (5, "own"), (7, ""), (8, None)],
    )
    deduped_df = jaccard.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (3, text + " x"),
        (5, "own"),
        (7, ""),
        (8, None),
    ]


@pytest.mark.overlap
@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_input_or_blank_documents(spark, rows):
    assert collect_sorted_tuples(
        jaccard.find_near_duplicates(documents(spark, rows)), *COLUMNS
    ) == expected(rows)


@pytest.mark.overlap
def test_dense_cluster_is_linked_without_replication(spark):
    members_df = spark.range(3000).selectExpr(
        "0L AS region",
        "id AS node",
        "101L AS size",
        "1L AS copies",
        "sequence(1L, 100L) AS shingles",
    )
    with_marks_df = members_df.selectExpr("*", "cast(array() AS array<long>) AS marks")
    links_df = regions.join_regions(
        with_marks_df, JaccardSpace(task_load=100 * POINT_OVERHEAD)
    )
    assert collect_sorted_tuples(links_df, "anchor", "n_links") == [(0, 2999)] * 3000


@pytest.mark.overlap
@pytest.mark.parametrize("fan_out", [FAN_OUT, 4])
def test_small_batches_and_multi_hop_exchange_preserve_results(spark, fan_out):
    rng = random.Random(3)
    rows = [
        (i, apply_random_edits(generate_text(i % 7, 10 + i % 7 * 20), rng, i % 3))
        for i in range(60)
    ]
    rows += [(60 + i, " " * 400) for i in range(6)]
    result_df = jaccard.find_near_duplicates(
        documents(spark, rows), batch_bytes=300, fan_out=fan_out
    )
    assert collect_sorted_tuples(result_df, *COLUMNS) == expected(rows)


@pytest.mark.overlap
@pytest.mark.parametrize(
    "exchange", [Exchange(1, 1), Exchange(5, 2), Exchange(2, 3)], ids=str
)
def test_every_exchange_topology_returns_global_frequency_levels(spark, exchange):
    rng = np.random.default_rng(0)
    shingle_pool = np.append(
        rng.integers(0, 2**64, 2000, np.uint64), np.array([0, 2**64 - 1], np.uint64)
    )
    shingles_by_sender = [
        np.unique(np.append(rng.choice(shingle_pool, 150), shingle_pool[-2:]))
        for _ in range(30)
    ]
    shingle_counts = Counter(np.concatenate(shingles_by_sender))
    blocks = pa.concat_tables(
        exchange.parcels(i, shingles, np.ones(len(shingles)))
        for i, shingles in enumerate(shingles_by_sender)
    )
    responses = compute_frequency_levels(
        spark.createDataFrame(blocks), exchange
    ).toArrow()
    for sender, shingles in enumerate(shingles_by_sender):
        levels = decode_frequency_levels(responses.filter(pc.field("sender") == sender))
        assert list(levels) == [
            int(6 * np.log2(shingle_counts[shingle])) for shingle in shingles
        ]


def test_exchange_blocks_stay_large_with_millions_of_hash_ranges():
    exchange = Exchange.reaching(8_000_000)
    shingles = np.unique(
        np.random.default_rng(0).integers(0, 2**64, 700_000, np.uint64)
    )
    blocks = exchange.parcels(7, shingles, np.ones(len(shingles)))
    assert exchange.hops == 2 and len(blocks) <= FAN_OUT
    assert pc.min(pc.binary_length(blocks["counts"])).as_py() > 100


@pytest.mark.overlap
def test_templated_page_clustering_depends_on_unique_content_length(spark):
    unique_word_counts = {"apart": [20], "together": [5], "bridged": [5, 20, 32]}
    texts = [
        f"{generate_text(template, 104)} {generate_text(f'{template} {length} {page}', length)}"
        for template, lengths in unique_word_counts.items()
        for length in lengths
        for page in range(20)
    ]
    rows = list(enumerate(texts))
    assert collect_sorted_tuples(
        jaccard.find_near_duplicates(documents(spark, rows)), *COLUMNS
    ) == expected(rows)


@settings(deadline=None, max_examples=150)
@given(
    st.integers(),
    st.integers(1, 120),
    st.sampled_from([30, 60, 75, 90, 100]),
    st.integers(1, 16),
)
def test_single_task_region_join_matches_brute_force(
    seed, n_sets, percent, sample_size
):
    sets = families(random.Random(seed), n_sets)
    points = [Point(i, len(s), 1, np.array(sorted(s)), ()) for i, s in enumerate(sets)]
    links = list(JaccardSpace(percent, sample_size, leaf_points=3).join(points, 0))
    assert clusters_from_links(n_sets, links) == brute_force_clusters(sets, percent)
