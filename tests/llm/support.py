"""Helpers for building small text tables. All texts, addresses and numbers in these tests are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_key doc key kept size n count salt salts part position digest host path rate copies "
    "failure_bits n_tokens bucket segment payload col"
).split()


def table(spark, schema: pa.Schema, rows, num_partitions: int = 3) -> DataFrame:
    """Build a DataFrame from tuples, with extra columns to expose name collisions. Missing values are null."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS} | {
        "odd.name": F.create_map(F.lit(1), F.lit(2))
    }
    return (
        spark.createDataFrame(arrow_table)
        .repartition(num_partitions)
        .withColumns(extra_columns)
    )


def documents(spark, rows, num_partitions: int = 3) -> DataFrame:
    return table(spark, DOCUMENTS_SCHEMA, rows, num_partitions)


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def write_data_dir(df: DataFrame, data_dir, table_name: str = "documents") -> str:
    df.write.parquet(f"{data_dir}/{table_name}.parquet")
    return str(data_dir)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words: int) -> str:
    """Generate a sentence of random words that shares no phrase with those from other seeds."""
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices("abcdefghiklmnoprstu", k=5)) for _ in range(n_words)
        )
        + "."
    )


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in each column, blank and very long texts, duplicate rows and duplicate IDs."""
    return [
        (9001, None, "a"),
        (9002, "", None),
        (9003, " \t\r\n\x0b\x0c", "a"),
        (None, generate_text("unnamed", 40), "b"),
        (None, generate_text("also unnamed", 40), "b"),
        (None, None, None),
        (9004, generate_text("twice", 30), "b"),
        (9004, generate_text("twice", 30), "b"),
        (9004, generate_text("same id", 30), "é"),
        (9005, generate_text("long", 60_000), "\U0001f600"),
        (-1, "\U0001f600 no break É é\x00 end", "￮"),
    ]
