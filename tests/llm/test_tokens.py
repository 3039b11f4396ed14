import math
import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import sentencepiece
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from roadflow.llm import packing, queries, token_counts
from roadflow.llm.tokenizer import Tokenizer
from tests.llm.support import (
    documents,
    edge_case_documents,
    sort_rows,
    generate_text,
    stored,
    collect_sorted_tuples,
)


def vocabulary_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encode():
    """Return a reference encoder for the default vocabulary, using Hugging Face ``tokenizers``."""
    model = tokenizers.Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    model.encode_special_tokens = True
    return lambda text: model.encode(text or "", add_special_tokens=False).ids


@pytest.mark.overlap
def test_histogram_stats_match_raw_lengths(spark, sample_dir, encode):
    rows = [
        *stored(sample_dir, "documents", "doc_id", "text"),
        *edge_case_documents(),
        (1, "<|endoftext|>"),
    ]
    lengths = sorted(len(encode(row[1])) for row in rows)
    sums_df = token_counts.with_suffix_sums(
        token_counts.compute_length_histogram(documents(spark, rows), Tokenizer(spark))
    )

    def sum_truncated_lengths(limit):
        return sum(min(length, limit) for length in lengths)

    expected = (
        (length, n, sum(lengths), sum_truncated_lengths(length))
        for length, n in Counter(lengths).items()
    )
    assert collect_sorted_tuples(
        sums_df, "n_tokens", "n_docs", "total_tokens", "truncated_tokens"
    ) == sort_rows(expected)
    limits = [0, 1, 512, 2047, 10**9]
    report = collect_sorted_tuples(
        token_counts.compute_truncation_stats(sums_df, limits),
        "context_limit",
        "docs_cut",
        "truncated_tokens",
    )
    assert report == sort_rows(
        (limit, sum(n > limit for n in lengths), sum_truncated_lengths(limit))
        for limit in limits
    )
    probabilities = [0.0, 0.25, 0.5, 0.999, 1.0]
    quantiles = collect_sorted_tuples(
        token_counts.compute_quantiles(sums_df, probabilities), "share", "n_tokens"
    )
    assert quantiles == [
        (p, lengths[max(math.ceil(p * len(lengths)) - 1, 0)]) for p in probabilities
    ]


@pytest.mark.overlap
def test_tokenizer_supports_each_vocabulary_format(spark, encode):
    text = generate_text(0, 30) + " </s> <|endoftext|> é"
    sp_model = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary_path("piece_bpe_32k.model")
    )
    encoders = {
        "byte_bpe_50k.json": encode,
        "byte_bpe_50k.tiktoken": encode,
        "piece_bpe_32k.model": sp_model.encode,
    }
    id_columns = [
        Tokenizer(spark, vocabulary_path(name)).ids("text") for name in encoders
    ]
    assert list(documents(spark, [(1, text)]).select(*id_columns).first()) == [
        encoder(text) for encoder in encoders.values()
    ]


@pytest.mark.overlap
def test_tokenizes_very_long_whitespace_run(spark):
    histogram = token_counts.compute_length_histogram(
        documents(spark, [(1, " " * 1_200_000)]), Tokenizer(spark)
    )
    assert collect_sorted_tuples(histogram, "n_tokens") == [(1_200_000,)]


@pytest.mark.overlap
def test_batches_preserve_all_tokens(spark, encode):
    rows = (
        [(i, generate_text(i, i * 7 % 90)) for i in range(100)]
        + edge_case_documents()
        + [(5, "again")] * 40
    )
    docs = documents(spark, rows)
    tokenizer = Tokenizer(spark)
    settings = {"context": 128, "token_budget": 500, "buckets": 4}
    plan = packing.plan_batches(docs, tokenizer, **settings)
    batches = {
        batch.batch_id: batch
        for batch in packing.fill_batches(docs, plan, tokenizer, -1).collect()
    }

    tokens_by_row = defaultdict(list)
    for row in plan.orderBy("first_token").collect():
        padded_ids = batches[row.batch_id].input_ids[row.slot] if row.n_tokens else []
        assert len(padded_ids) == (row.padded_length or 0)
        tokens_by_row[row.doc_id, bytes(row.row_key), row["copy"]] += [
            token for token in padded_ids if token >= 0
        ]
    assert sort_rows((key[0], ids) for key, ids in tokens_by_row.items()) == sort_rows(
        (r[0], encode(r[1])) for r in rows
    )
    assert sorted(batches) == list(range(len(batches)))
    free_slots = [
        (b.padded_length, 500 // b.padded_length - len(b.input_ids))
        for b in batches.values()
    ]
    assert min(n_free for _, n_free in free_slots) == 0
    assert max(Counter(length for length, n_free in free_slots if n_free).values()) == 1
    repartitioned_plan = packing.plan_batches(
        docs.repartition(7), tokenizer, **settings
    )
    assert collect_sorted_tuples(repartitioned_plan, "*") == collect_sorted_tuples(
        plan, "*"
    )


@pytest.mark.overlap
def test_batch_plan_and_token_lengths_totals_match(spark, sample_dir):
    plan = queries.batch_plan(spark, sample_dir)
    packed_tokens, padded_tokens = plan.selectExpr(
        "sum(n_tokens)", "sum(padded_length)"
    ).first()
    assert (
        packed_tokens == queries.token_lengths(spark, sample_dir).first().total_tokens
    )
    assert padded_tokens < 1.12 * packed_tokens


@pytest.mark.overlap
def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    tokenizer = Tokenizer(spark)
    assert packing.plan_batches(docs, tokenizer).isEmpty()
    assert token_counts.with_suffix_sums(
        token_counts.compute_length_histogram(docs, tokenizer)
    ).isEmpty()


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 1000), min_size=1, max_size=11),
    st.integers(1, 6),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    def count_padded_tokens(boundaries):
        return sum(
            n * min(bound for bound in boundaries if bound >= length)
            for length, n in histogram.items()
        )

    *shorter_lengths, max_length = sorted(histogram)
    min_tokens = min(
        count_padded_tokens([*splits, max_length])
        for n in range(n_buckets)
        for splits in combinations(shorter_lengths, n)
    )
    optimal_boundaries = packing.find_optimal_boundaries(histogram, n_buckets)
    assert (
        len(optimal_boundaries) <= n_buckets
        and count_padded_tokens(optimal_boundaries) == min_tokens
    )
