"""Tests for reading saved page files. All contents, including the corrupt ones, are synthetic."""

import pytest

from reeltally.sources.landing import read_page_files
from tests.comparison import capture_plans


def test_many_small_files_are_scanned_in_few_tasks_without_python_rdd(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for page_number in range(200 * parallelism):
        (tmp_path / f"{page_number}.json").write_text("{}")
    with capture_plans(spark) as plans:
        pages_df = read_page_files(spark, str(tmp_path))
        assert pages_df.filter("body = '{}'").count() == 200 * parallelism
    assert not any("ExistingRDD" in plan for plan in plans)
    assert 0 < len(pages_df.inputFiles()) <= 2 * parallelism


def test_reads_empty_and_corrupt_pages_and_excludes_other_files(spark, tmp_path):
    folder = tmp_path / "my 100% feed"
    folder.mkdir()
    assert read_page_files(spark, str(folder)).count() == 0
    files = {"1.json": "\ufeff é\r\n\0".encode(), "2.503.json": b"", "2.json": b"\xff"}
    for name, content in (
        files | dict.fromkeys(["_3.json", ".4.json", "5.txt"], b"")
    ).items():
        (folder / name).write_bytes(content)
    pages = sorted(read_page_files(spark, str(folder)).collect())
    assert [page[1:] for page in pages] == [
        (200, "\ufeff é\r\n\0"),
        (503, ""),
        (200, "\ufffd"),
    ]

    (folder / "first.json").touch()
    with pytest.raises(Exception, match="not the name of a page: .*first.json"):
        read_page_files(spark, str(folder)).collect()
