import gzip

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pairscope.sources.text import (
    compact_files,
    read_lines,
    unpack_files,
    unpacked_glob,
)
from tests.helpers import row_multiset, session_settings, write_files

ARCHIVE_SCHEMA = "file_name string, line_no bigint, line string"


def test_glob_reads_matching_files_and_preserves_file_names(spark, tmp_path):
    files = {
        "7/part-a b+%": [" x\t", "", ""],
        "7/notes": ["no"],
        "day=8/part-k=v": ['"'],
    }
    lines_df = read_lines(spark, f"{write_files(tmp_path, files)}/*/part-*")
    assert row_multiset(lines_df.select("folder", "file_name", "line")) == {
        ("7", "part-a b+%", " x\t"): 1,
        ("7", "part-a b+%", ""): 2,
        ("8", "part-k=v", '"'): 1,
    }


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "part-0.gz").write_bytes(gzip.compress(b"1\t2\r\n3\t4"))
    assert [row.line for row in read_lines(spark, str(tmp_path)).collect()] == [
        "1\t2",
        "3\t4",
    ]


def test_unmatched_glob_returns_empty_and_missing_dir_raises(spark, tmp_path):
    assert read_lines(spark, f"{tmp_path}/*/part-*").collect() == []
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_lines(spark, f"{tmp_path}/missing/part-*")


def test_unpack_splits_large_file_across_tasks_and_preserves_line_order(
    spark, tmp_path
):
    texts = [f"\N{BYTE ORDER MARK}{i}" for i in range(3000)]
    rows = [("big", line_no, text) for line_no, text in enumerate(texts, start=1)] + [
        ("", 1, "x")
    ]
    unpack_files(
        spark.createDataFrame(rows[::-1], ARCHIVE_SCHEMA), str(tmp_path / "files")
    )
    assert len(list(tmp_path.glob("files/file_name=big/part-*"))) > 2

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines = read_lines(
            spark, unpacked_glob(str(tmp_path / "files")), ordered=True
        ).collect()
    sorted_lines = sorted(lines, key=lambda row: (row.file_name, row.line_order))
    assert [(row.file_name, row.line) for row in sorted_lines] == [
        (name, text) for name, _, text in sorted(rows)
    ]


def test_compaction_respects_max_files_and_preserves_input(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {f"part-{n}": [str(n), "", "same"] for n in range(40)}
    )
    assert compact_files(spark, source, str(tmp_path / "out"), max_files=2) == 2
    assert len(list(tmp_path.glob("in/*"))) == 40
    source_df, compacted_df = (
        read_lines(spark, path).select("line") for path in (source, f"{tmp_path}/out")
    )
    assert row_multiset(compacted_df) == row_multiset(source_df)
