import pytest

import corpus_pipeline
from roadflow.llm import exact_dedup, staging
from tests.llm.support import (
    write_data_dir,
    documents,
    edge_case_documents,
    generate_text,
    collect_sorted_tuples,
)


@pytest.mark.overlap
def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [(i, generate_text(i, 80), "abc"[min(i % 6, 2)]) for i in range(60)]
    bad_rows = [
        (100, "too short", "a"),
        (101, clean_rows[1][1], "a"),
        (102, clean_rows[2][1] + " more", "a"),
    ]
    docs = input_df = documents(spark, clean_rows + bad_rows)
    ids_by_stage = []
    for _, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = staging.stage(transform(spark, docs, ""))
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_by_stage[:3] == [[*range(60), 101, 102], [*range(60), 102], [*range(60)]]
    assert ids_by_stage[3].count(1) == 2 and set(ids_by_stage[3]) < set(range(60))
    assert ids_by_stage[4] == ids_by_stage[3]


@pytest.mark.overlap
@pytest.mark.parametrize("rows", [[], edge_case_documents()], ids=["empty", "odd"])
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, rows):
    plan = corpus_pipeline.run(spark, write_data_dir(documents(spark, rows), tmp_path))
    assert set(collect_sorted_tuples(plan, "doc_id")) == (
        {(9004,), (9005,), (None,)} if rows else set()
    )


def test_deduplicates_when_broadcast_threshold_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(staging, "BROADCAST_BYTES", 0)
    deduplicated_df = exact_dedup.drop_exact_duplicates(
        documents(spark, [(1, "a"), (1, "a"), (2, "a"), (3, "b")])
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [(1,), (3,)]


def test_staging_restores_session_config(spark):
    original_conf = {key: spark.conf.get(key) for key in staging.STAGING_CONF}
    indexed_df = staging.with_global_position(
        spark.range(1000).selectExpr("id * 37 % 1000 AS value"), "value"
    )
    assert indexed_df.filter("position = value").count() == 1000
    assert (
        {key: spark.conf.get(key) for key in original_conf}
        == original_conf
        != staging.STAGING_CONF
    )
