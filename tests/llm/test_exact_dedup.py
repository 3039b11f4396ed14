import random

import duckdb
import pytest

from roadflow.llm import exact_dedup, queries
from roadflow.llm.exact_dedup import DedupEntry
from tests.llm.support import documents, edge_case_documents, collect_sorted_tuples
from tests.support import assert_same_rows

pytestmark = pytest.mark.overlap


def run_reference_sql(docs_df):
    with duckdb.connect() as conn:
        conn.register("documents", docs_df.select("doc_id", "text").toArrow())
        return conn.sql(queries.EXACT_COPIES_SQL).to_arrow_table().to_pylist()


def test_query_matches_reference_sql(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    assert_same_rows(
        queries.exact_copies(spark, sample_dir), run_reference_sql(docs_df)
    )


@pytest.mark.parametrize("fan_in, leaf_rows", [(2, 50), (3, 100), (16, 100_000)])
def test_duplicate_groups_are_independent_of_merge_tree_shape(spark, fan_in, leaf_rows):
    rng = random.Random(fan_in)
    texts = [
        f"t{' ' * rng.randrange(3)}{rng.randrange(300) if i % 3 else 'hot'}"
        for i in range(1500)
    ]
    docs_df = documents(
        spark,
        [
            *enumerate(texts),
            *edge_case_documents(),
            (None, "t  hot"),
            (2**63 - 1, "t\n\n\n7"),
        ],
        11,
    )
    assert_same_rows(
        exact_dedup.find_exact_duplicates(docs_df, fan_in, leaf_rows).drop("row_key"),
        run_reference_sql(docs_df),
    )


def test_digest_collisions_with_different_secondary_hashes_are_not_merged():
    def make_entry(secondary_hash, doc_id, size=1):
        return DedupEntry(bytes(32) + secondary_hash, -5, False, doc_id, doc_id, size)

    runs = [
        [make_entry(b"a", 7), make_entry(b"b", 2)],
        [make_entry(b"a", 3, 4)],
        [make_entry(b"b", 9)],
    ]
    assert list(exact_dedup.merge_sorted_runs(runs)) == [
        make_entry(b"a", 3, 5),
        make_entry(b"b", 2, 2),
    ]


def test_deduplication_keeps_one_row_per_text(spark):
    docs_df = documents(
        spark,
        [
            (1, "a b"),
            (2, "a  b"),
            (2, "a  b"),
            (2, "c"),
            (None, "c"),
            (None, "d"),
            (3, None),
        ],
    )
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (2, "a  b"),
        (2, "c"),
        (3, None),
        (None, "d"),
    ]


def test_empty_input(spark):
    assert exact_dedup.drop_exact_duplicates(documents(spark, [])).isEmpty()
