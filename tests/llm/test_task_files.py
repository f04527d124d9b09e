"""Tests for output paths that tasks write to directly. The bucket and page are fictitious."""

import pytest

from quayside.llm.task_files import _to_arrow_uri, new_output_folder
from quayside.llm.warc_reader import read_warc
from quayside.llm.warc_writer import write_warc
from quayside.operators.frames import create_small_df
from quayside.sources.files import StoragePath


def test_converts_hadoop_s3_uris_to_arrow_uris():
    assert _to_arrow_uri("s3a://bucket/a b/s3a:") == "s3://bucket/a%20b/s3a:"
    assert _to_arrow_uri("hdfs://host:8020/data") == "hdfs://host:8020/data"


def test_warc_round_trips_through_viewfs_mount(spark, tmp_path):
    mount_config_key = "fs.viewfs.mounttable.archive.link./out"
    spark._jsc.hadoopConfiguration().set(mount_config_key, tmp_path.as_uri())
    page = (1, "https://example.org/", "<p>hello</p>")
    output_dir = "viewfs://archive/out/a"
    write_warc(
        create_small_df(spark, [page], "page_id long, url string, html string"),
        output_dir,
    )
    assert list((tmp_path / "a").glob("*.warc*"))
    assert read_warc(spark, output_dir).filter("record_type = 'response'").count() == 1


def test_rejects_unsupported_filesystem_before_running_jobs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(StoragePath, "resolved", lambda _: "unheard://of/store")
    with pytest.raises(ValueError, match="Arrow cannot reach unheard://of/store"):
        new_output_folder(spark, str(tmp_path / "out"))
