"""Test that lakes with many files are listed and read on executors, with results matching Spark's text reader."""

from collections import Counter
from datetime import date
from unittest.mock import patch

from roadflow.sources.lake import Lake
from tests.test_jobs import DAY_PARTITION, write_files


def test_driver_does_not_index_many_small_files(spark, tmp_path):
    files = {f"{DAY_PARTITION}/zone={i % 3}/{i}.json": str(i) for i in range(1200)}
    write_files(tmp_path, files)
    lines_df = Lake(spark, str(tmp_path)).lines([date(2024, 2, 12)])
    write_files(tmp_path, {f"{DAY_PARTITION}/zone=0/later.json": "later"})
    assert sorted(lines_df.collect()) == sorted(files.items())
    assert not [path for path in lines_df.inputFiles() if path.endswith(".json")]
    assert lines_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_executor_reader_matches_spark_reader(spark, tmp_path):
    root = tmp_path / "raw [lake]"
    lake = Lake(spark, str(root))
    file_names = (
        "a.json",
        "_a.json",
        "_a=b.json",
        ".a.json",
        "a.json._COPYING_",
        "a.txt",
        "deeper/a.json",
        "a+%41 b.json",
    )
    folders = (
        f"{DAY_PARTITION}/zone=Z",
        f"{DAY_PARTITION}/_hidden",
        DAY_PARTITION,
        f"_archive/{DAY_PARTITION}/zone=Z",
        "_error/a/b/c",
        "x [1]/{a,b}/?/100%",
    )
    # Synthetic malformed text with byte order marks, blank lines and mixed line endings.
    text = "\ufeffa\r\n\n \t\n\ufeffé\rb\n" + "long" * 9 + "\n123456\n1234567\nend\r"
    write_files(
        root, {f"{folder}/{name}": text for folder in folders for name in file_names}
    )
    write_files(root, {f"{DAY_PARTITION}/zone=Z/empty.json": ""})
    (root / DAY_PARTITION / "zone=Z/bytes.json").write_bytes(b"\xff\xfe{\n\xc3")

    def collect_line_counts():
        dfs = (lake.lines(), lake.archived_lines([date(2024, 2, 12)]))
        return [
            Counter(df.selectExpr("file_path", "hex(line)").collect()) for df in dfs
        ]

    expected = collect_line_counts()
    with patch("roadflow.sources.lake.INDEXED_FILES", 0), patch(
        "roadflow.sources.text_files.SPLIT_BYTES", 7
    ):
        assert collect_line_counts() == expected and all(expected)


def test_falls_back_to_spark_reader_when_direct_storage_access_fails(spark, tmp_path):
    write_files(tmp_path, {f"{DAY_PARTITION}/zone=Z/a.json": "a"})
    with patch("roadflow.sources.lake.INDEXED_FILES", 0), patch.object(
        Lake, "for_executors", side_effect=OSError
    ):
        assert Lake(spark, str(tmp_path)).lines().first().line == "a"
