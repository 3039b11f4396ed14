import math
from collections import Counter
from fractions import Fraction

import pytest

from roadflow.llm import mixing, queries, staging
from tests.llm.support import (
    write_data_dir,
    documents,
    edge_case_documents,
    sort_rows,
    split_words,
    stored,
    collect_sorted_tuples,
)


def reference_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = {
        source: i % 3 + 1
        for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    targets = {}
    while weights:
        words_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                weights.pop(source) * words_per_weight, 3 * sizes[source]
            )
    return {
        source: (sizes[source], pytest.approx(float(target)))
        for source, target in targets.items()
    }


def compute_rates(docs_df):
    return mixing.compute_sampling_rates(
        mixing.assign_weights_round_robin(
            mixing.compute_source_sizes(docs_df, mixing.word_count())
        )
    )


@pytest.mark.overlap
def test_targets_match_reference_implementation(spark, sample_dir, tmp_path):
    rows = (
        stored(sample_dir, "documents", "doc_id", "text", "source")
        + edge_case_documents()
    )
    result = queries.source_mix(
        spark, write_data_dir(documents(spark, rows), tmp_path)
    ).collect()
    assert {
        row.source: (row.source_size, row.target) for row in result
    } == reference_targets(rows)
    assert sort_rows((r.doc_id, r["size"]) for r in result) == sort_rows(
        (r[0], len(split_words(r[1]))) for r in rows
    )
    for row in result:
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
        assert row.taken == row.copies * row["size"]


@pytest.mark.overlap
def test_mixture_approximates_targets_regardless_of_partitioning(spark):
    sources = ["hot"] * 12 + ["a"] * 4 + ["b", "c", None, None]
    rows = [(i, "word " * (1 + i % 7), sources[i % 20]) for i in range(40_000)]
    docs_df = documents(spark, rows)
    mixture_df = mixing.mix(docs_df, compute_rates(docs_df))
    assert mixture_df.columns == docs_df.columns
    sampled_sizes = dict(
        mixing.compute_source_sizes(mixture_df, mixing.word_count()).collect()
    )
    assert sampled_sizes == {
        s: pytest.approx(t.expected, rel=0.04)
        for s, (_, t) in reference_targets(rows).items()
    }
    assert collect_sorted_tuples(mixture_df, "doc_id") == collect_sorted_tuples(
        mixing.mix(docs_df.repartition(5), compute_rates(docs_df)), "doc_id"
    )


@pytest.mark.overlap
def test_sampling_rates_are_capped_for_unreachable_targets(spark):
    values_sql = "('a', 10, 1.0), ('b', 20, 5.0), ('c', 30, 0.0), ('d', 5, null)"
    sources_df = spark.sql(
        f"VALUES {values_sql} AS sources(source, source_size, weight)"
    )
    rates = collect_sorted_tuples(
        mixing.compute_sampling_rates(sources_df, scale=9), "source", "rate"
    )
    assert rates == [("a", 3.0), ("b", 3.0), ("c", 0.0), ("d", 0.0)]


@pytest.mark.overlap
@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_empty_input_or_blank_documents(spark, rows):
    docs_df = documents(spark, rows)
    assert mixing.mix(docs_df, compute_rates(docs_df)).isEmpty()


def test_mixture_is_unchanged_when_rates_exceed_broadcast_threshold(spark, monkeypatch):
    docs_df = documents(
        spark,
        [(i, "a b", f"s{i % 3 and i % 50}") for i in range(900)]
        + edge_case_documents(),
    )
    rates_df = compute_rates(docs_df)
    broadcast_result = collect_sorted_tuples(
        mixing.mix(docs_df, rates_df), "doc_id", "source"
    )
    monkeypatch.setattr(staging, "BROADCAST_BYTES", 0)
    assert (
        collect_sorted_tuples(mixing.mix(docs_df, rates_df), "doc_id", "source")
        == broadcast_result
    )
