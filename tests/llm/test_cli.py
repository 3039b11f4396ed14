"""End-to-end tests for each CLI job on Parquet tables. All texts, turns and addresses are synthetic."""

import gzip
from itertools import count

import pyarrow as pa
import pytest

from roadflow.llm import cli, warc
from tests.llm.support import (
    PAGES_SCHEMA,
    documents,
    generate_text,
    table,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.overlap

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def through(spark, work_dir, input_df, *jobs):
    """Write ``input_df`` to Parquet, run the CLI jobs as a pipeline, and return the final output."""
    input_df.write.parquet(f"{work_dir}/0")
    for step, (job, *options) in zip(count(1), map(str.split, jobs)):
        assert (
            cli.main(
                [job, f"{work_dir}/{step - 1}", f"{work_dir}/{step}", *options], spark
            )
            == 0
        )
    return spark.read.parquet(f"{work_dir}/{len(jobs)}")


@pytest.mark.parametrize(
    "job, kept",
    [
        ("filter --policy strict-1", [1, 2, 3]),
        ("dedup", [1, 3, 4]),
        ("near-dedup --percent 90", [1, 4]),
    ],
)
def test_cleaning_jobs_filter_rows_and_preserve_columns(spark, tmp_path, job, kept):
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 80)),
            (2, generate_text(1, 80)),
            (3, generate_text(1, 80) + " more."),
            (4, generate_text(4, 30)),
        ],
    )
    result_df = through(spark, tmp_path, docs_df, job)
    assert (
        result_df.columns == docs_df.columns
        and sorted(row.doc_id for row in result_df.collect()) == kept
    )


def test_ablations_job_requires_only_ledger_output(spark, tmp_path):
    report_df = through(
        spark,
        tmp_path,
        documents(spark, [(1, generate_text(1, 80)), (2, generate_text(2, 30))]),
        "ledger",
        "ablations",
    )
    assert collect_sorted_tuples(
        report_df.filter("policy = 'strict-1' AND n_changed > 0"), "rule"
    ) == [("under_fifty_words",)]


def test_pack_job_preserves_all_mixture_tokens(spark, tmp_path):
    docs_df = documents(spark, [(1, "one two three", "a"), (2, "four five six", "b")])
    batches_df = through(
        spark,
        tmp_path,
        docs_df,
        "mix --weight b 0",
        "pack --context 2 --token-budget 4",
    )
    assert collect_sorted_tuples(batches_df, "doc_ids", "lengths") == [
        ([1, 1], [1, 1]),
        ([1, 1], [2, 2]),
    ]


def test_tokens_job_counts_tokens(spark, tmp_path):
    counts_df = through(
        spark, tmp_path, documents(spark, [(1, "one two three"), (2, None)]), "tokens"
    )
    assert collect_sorted_tuples(counts_df, "n_tokens", "n_docs") == [(0, 1), (3, 1)]


def test_personal_data_job_writes_pii_spans(spark, tmp_path):
    pii_df = through(
        spark, tmp_path, documents(spark, [(1, "ask a@b.example")]), "personal-data"
    )
    assert collect_sorted_tuples(pii_df, "spans") == [([(4, 15, "email", False)],)]


def test_urls_job_applies_block_and_allow_options(spark, tmp_path):
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(1, "http://a.test"), (2, "http://a.test/open/x"), (3, "http://b.test/")],
    )
    result_df = through(
        spark, tmp_path, pages_df, "urls --block a.test --allow a.test/open/"
    )
    assert collect_sorted_tuples(result_df, "page_id", "verdict") == [
        (1, "block"),
        (2, "allow"),
        (3, "allow"),
    ]


def test_chat_job_formats_text_turns(spark, tmp_path):
    formatted_df = through(
        spark, tmp_path, table(spark, TURNS_SCHEMA, [(1, 0, "user", "hello")]), "chat"
    )
    assert collect_sorted_tuples(formatted_df, "formatted") == [
        ("<s>[INST]user[/INST]hello</s>",)
    ]


def test_corrupt_archive_fails_job_but_valid_archives_are_processed(spark, tmp_path):
    pages_dir, archive_dir, seekable_dir = (
        str(tmp_path / name) for name in ("pages", "whole", "seekable")
    )
    table(spark, PAGES_SCHEMA, [(1, "http://a.test/", "page")]).write.parquet(pages_dir)
    assert cli.main(["archive", pages_dir, archive_dir], spark) == 0
    # Deliberately corrupted for the test.
    (tmp_path / "whole/broken.gz").write_bytes(gzip.compress(b"no record"))
    assert cli.main(["normalise", archive_dir, seekable_dir], spark) == 1
    assert collect_sorted_tuples(
        warc.read_records(warc.read_index(spark, seekable_dir), seekable_dir), "payload"
    ) == [(b"page",)]
