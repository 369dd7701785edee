"""Parsers' quarantine and strict mode, labelled folders, text overwrite and
topic reads from a timestamp."""

import os

import pytest
from pyspark.sql import functions as F

from eventide.plans import  topics
from eventide.sinks.topics import as_csv_value
from eventide.sources.files import read_headerless_csv, read_nested_compressed, read_text_lines
from tests.tables import write_tables

T0 = 1_762_128_000


def test_click_messages_quarantine_and_strict(spark, tmp_path):
    msgs = [(1, "clicks", 0, None, None, "1,2,p,c,1762128000"), (2, "clicks", 0, None, None, "1,2,p,,17621x"),
            (3, "clicks", 0, None, None, "1,2,p"), (4, "clicks", 0, None, None, "1,99999999999999999999,p,c,1")]
    base = write_tables(str(tmp_path / "t"), {"topic_records": msgs})
    ok = topics.ingest_delimited(spark, base).collect()
    assert [r["msg_offset"] for r in ok] == [1]
    assert sorted(r["msg_offset"] for r in topics.click_rejects(spark, base).collect()) == [2, 3, 4]
    with pytest.raises(Exception, match="bad message"):
        topics.ingest_delimited(spark, base, strict=True).collect()


def test_text_sink_replaces_folder(spark, sf001, tmp_path):
    out = str(tmp_path / "text")
    spark.createDataFrame([("stale",)], "value string").write.text(out)
    lines = topics.text_sink_overwrite(spark, sf001, out_dir=out)
    assert lines.where("value = 'stale'").count() == 0
    assert lines.count() == topics.word_count(spark, sf001).count()
    assert lines.where(~F.col("value").rlike(r"^\(.*,[0-9]+\)$")).count() == 0


def test_topic_from_timestamp(spark, sf001):
    start = "2025-11-05 00:00:00"
    got = topics.topic_source(spark, sf001, start=start)
    assert got.where(F.col("event_time") < F.to_timestamp(F.lit(start))).count() == 0
    assert 0 < got.count() < topics.topic_source(spark, sf001).count()


def test_published_values_keep_every_field(spark):
    rows = spark.createDataFrame([(1, None, "a b"), (2, "x", None)], "n long, t string, u string")
    assert [r.value for r in as_csv_value(rows).collect()] == ["1,,a b", "2,x,"]


def test_file_readers(spark, tmp_path):
    text_dir = tmp_path / "text"
    text_dir.mkdir()
    (text_dir / "a.txt").write_text("first line\n\nthird\n")
    assert [r.value for r in read_text_lines(spark, str(text_dir)).collect()] == ["first line", "", "third"]
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    (csv_dir / "o.csv").write_text("1,create,,100\n2,pay,tx9,105\n")
    rows = read_headerless_csv(spark, str(csv_dir)).orderBy("order_id").collect()
    assert rows[0]["tx_id"] is None and rows[1]["tx_id"] == "tx9" and rows[1]["ts"] == 105
    import gzip

    deep = tmp_path / "top" / "a" / "b" / "c"
    deep.mkdir(parents=True)
    with gzip.open(deep / "r.csv.gz", "wt") as fh:
        fh.write("s1,10,20.5,1\ns2,,,2\n")
    (tmp_path / "top" / "plain.csv").write_text("s3,11,21.0,3\n")
    got = read_nested_compressed(spark, str(tmp_path / "top")).orderBy("seq").collect()
    assert [(r.id, r.ts, r.temperature, r.seq) for r in got] == [("s1", 10, 20.5, 1), ("s2", None, None, 2),
                                                                  ("s3", 11, 21.0, 3)]
