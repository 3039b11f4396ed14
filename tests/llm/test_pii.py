import hashlib
import re

import pytest

from roadflow.llm import pii, queries
from tests.llm.support import (
    write_data_dir,
    documents,
    edge_case_documents,
    sort_rows,
    generate_text,
    stored,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.overlap

# Synthetic test data: none of these addresses or numbers belongs to a real person.
EDGE_CASE_TEXTS = [
    "a@b.c_d@e.f and x@y and \U0001f600 é.z@host.example.",
    "1.2.3.4.5.6.7.8 256.1.1.1 0000000001.2.3.4 9999999999999999999999.1.1.1 v10.0.0.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111  1111 1111 1111, 00000000000000000000",
    "+4222 2222 2222 22 +1 (555) 010-0000. +12345 +00000000000000 +1.2.3.4.5.6.7.8.9.0@a.b",
    "1.2.3.4@5.6.7.8",
    "7" * 50_000 + " a@" + "b." * 20_000 + "c",
    "10.0.0.1 " * 5_000,
]


def extract_digits(value):
    return [int(digit) for digit in re.sub("[^0-9]", "", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda v: max(map(int, v.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda v: 14 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda v: 10 <= len(extract_digits(v)) <= 15,
    ),
}


def expected(doc_id, text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    serialized_spans = ",".join(
        "%s:%d:%d" % span for span in sorted(spans, key=lambda span: span[1])
    )
    counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS)
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def learned(findings, texts):
    rows = findings.documents.collect()
    return {
        (texts[row.doc_id][s.start : s.end], s.kind)
        for row in rows
        for s in row.spans
        if s.learned
    }


def test_builtin_detectors_match_reference_regexes(spark, sample_dir, tmp_path):
    rows = (
        stored(sample_dir, "documents", "doc_id", "text")
        + edge_case_documents()
        + list(enumerate(EDGE_CASE_TEXTS, 5000))
    )
    result_df = queries.personal_data(
        spark, write_data_dir(documents(spark, rows), tmp_path)
    )
    assert collect_sorted_tuples(result_df, *result_df.columns[:6]) == sort_rows(
        expected(*row[:2]) for row in rows
    )
    for spans, digest in collect_sorted_tuples(result_df, "spans", "base_sha256"):
        base_spans = ",".join(
            span for span in spans.split(",") if not span.startswith(pii.LEARNED_PREFIX)
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == digest


def test_bootstrapping_discovers_held_out_identifiers_in_two_iterations(spark):
    local_numbers = [f"0555-01{i:02}" for i in range(20)]
    phrases = [f"ring +1 (555) 010-{i:04}" for i in range(300)]
    phrases += [
        f"{word} {number}" for word in ("ring", "fax:") for number in local_numbers
    ]
    phrases += ["fax: 555/0199", f"bare {local_numbers[0]}"]
    phrases += [f"on 2024-01-{day:02}" for day in range(1, 29)] + [
        f"on +1 (555) 010-000{i}" for i in range(5)
    ]
    phrases += ["echo a@b.example"] * 50 + ["echo 123456789"]
    texts = [
        f"{generate_text(i, 6)} {phrase} {generate_text(-i, 6)}"
        for i, phrase in enumerate(phrases)
    ]
    docs_df = documents(spark, enumerate(texts))

    findings = pii.detect_pii(docs_df)
    assert learned(findings, texts) == {
        (number, "like_phone") for number in (*local_numbers, "555/0199")
    }
    assert collect_sorted_tuples(findings.patterns, "pattern") == [
        ("fax: X",),
        ("ring X",),
    ]
    single_iteration_findings = pii.detect_pii(
        docs_df, bootstrap=pii.BootstrapConfig(max_turns=1)
    )
    assert learned(single_iteration_findings, texts) == {
        (number, "like_phone") for number in local_numbers
    }


def test_custom_seeds_bootstrap_new_pii_type(spark):
    texts = [f"patient no. PX-{i:05} was seen" for i in range(10)]
    seeds_df = spark.range(9).selectExpr(
        "format_string('PX-%05d', id) AS value", "'patient' AS kind"
    )
    findings = pii.detect_pii(documents(spark, enumerate(texts)), seeds_df)
    assert learned(findings, texts) == {
        (f"PX-{i:05}", "like_patient") for i in range(10)
    }


def test_empty_input(spark):
    assert pii.detect_pii(documents(spark, [])).documents.isEmpty()
