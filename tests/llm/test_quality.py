import random
import re
from collections import Counter

import pytest

from roadflow.llm import quality, queries
from tests.llm.support import (
    write_data_dir,
    documents,
    edge_case_documents,
    sort_rows,
    generate_text,
    split_words,
    stored,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.overlap

FAILING_TEXTS = {
    "too_few_words": generate_text(1, 19),
    "repeated_passages": " ".join([generate_text(2, 30)] * 2),
    "many_symbols": generate_text(3, 60).replace(" ", "# "),
    "repeated_lines": generate_text(4, 60) + "\nagain." * 4,
    "short_words": " ".join(word[:2] for word in generate_text(5, 60).split()),
    "long_words": generate_text(6, 60).replace(" ", "lengthening "),
    "few_lettered_words": " ".join(map(str, range(1000, 1060))),
    "shouting": generate_text(7, 60).upper(),
    "tiny_vocabulary": " ".join(
        random.Random(8).choices(generate_text(8, 6).split(), k=60)
    ),
    "unfinished_lines": generate_text(9, 60)[:-1],
    "under_fifty_words": generate_text(10, 49),
    "stuttering": " ".join(f"{word} {word}" for word in generate_text(11, 30).split()),
}


def expected(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_reference_implementation(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", " \r\n"], k=size))
        for size in range(120)
    ]
    texts += ["a " * 8, "a " * 9, "x y " * 50_000, *FAILING_TEXTS.values()]
    rows = (
        stored(sample_dir, "documents", "doc_id", "text")
        + edge_case_documents()
        + list(enumerate(texts, 5000))
    )
    result = queries.quality_verdicts(
        spark, write_data_dir(documents(spark, rows), tmp_path)
    )
    assert collect_sorted_tuples(result, *result.columns[:7]) == sort_rows(
        expected(*row[:2]) for row in rows
    )
    assert result.filter("base_failed AND kept").isEmpty()
    rescued_counts = Counter(
        collect_sorted_tuples(
            result.filter("n_rescued IS NOT NULL"), "failed_rules", "n_rescued"
        )
    )
    assert rescued_counts and all(
        count == n_rescued for (_, n_rescued), count in rescued_counts.items()
    )


def test_each_rule_sets_its_own_bit(spark):
    texts = [*(FAILING_TEXTS[name] for name in quality.RULES), generate_text(0, 50)]
    bitmasks = dict(
        collect_sorted_tuples(
            quality.ledger(documents(spark, enumerate(texts))), "doc_id", "failure_bits"
        )
    )
    assert all(bitmasks[i] >> i & 1 for i in range(len(quality.RULES)))
    assert bitmasks[len(texts) - 1] == 0


def test_standard_policy_matches_labels(spark, sample_dir):
    labels = dict(stored(sample_dir, "labels", "doc_id", "quality"))
    verdicts = collect_sorted_tuples(
        queries.quality_verdicts(spark, sample_dir).filter("NOT base_failed"),
        "doc_id",
        "kept",
    )
    assert all(
        passed == bool(labels[doc_id])
        for doc_id, passed in verdicts
        if doc_id in labels
    )


def test_ablations_match_toggling_each_rule(spark):
    ledger_df = quality.ledger(
        documents(
            spark, enumerate([*FAILING_TEXTS.values(), generate_text(0, 50), None])
        )
    )
    bitmasks = [row.failure_bits for row in ledger_df.collect()]
    policies = {
        policy.version: policy
        for policy in (quality.BASE, quality.STANDARD, quality.STRICT)
    }
    report = quality.ablations(ledger_df, *policies.values()).collect()
    assert len(report) == len(policies) * len(quality.RULES)
    for row in report:
        policy = policies[row.policy]
        toggled_policy = quality.QualityPolicy(
            "trial", tuple(set(policy.rules) ^ {row.rule})
        )
        assert row.n_rejected == sum(bool(bits & policy.mask) for bits in bitmasks)
        assert row.n_changed == sum(
            bool(bits & policy.mask) != bool(bits & toggled_policy.mask)
            for bits in bitmasks
        )


def test_filter_preserves_columns_and_computes_metrics_once(spark):
    docs = documents(spark, edge_case_documents())
    filtered_df = quality.filter_by_policy(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (9004,),
        (9004,),
        (9004,),
        (9005,),
        (None,),
        (None,),
    ]
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("P{Lu}") == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert quality.ablations(quality.ledger(documents(spark, []))).isEmpty()
