"""Spark-watermarked window counts: finalised windows equal the batch counts."""

import os

from eventide.plans import traffic
from eventide.sources.tables import stream_table
from eventide.streaming.windows import append_to_files, windowed_counts
from tests.tables import write_tables

T0 = 1_762_128_000


def test_watermarked_hourly_counts(spark, tmp_path):
    base = str(tmp_path / "in")
    rows = [(1, 1, 1, "pv", T0 + i * 600) for i in range(30)] + [(2, 1, 1, "pv", T0 + 5)]
    # a row far in the future moves the watermark past every earlier hour
    rows.append((3, 1, 1, "pv", T0 + 10 * 86400))
    write_tables(base, {"user_behavior": rows})
    stream = traffic.views(stream_table(spark, base, "user_behavior"))
    counts = windowed_counts(stream, "ts", "1 hour", lateness="10 minutes")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    append_to_files(counts, out, ckpt, available_now=True).awaitTermination()
    # the first trigger only advances the watermark; a second run emits the closed hours
    append_to_files(counts, out, ckpt, available_now=True).awaitTermination()
    got = spark.read.parquet(out)
    want = traffic.page_views(spark, base).where(f"window_end < timestamp_seconds({T0 + 9 * 86400})")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.count() == 5 and os.path.isdir(ckpt)
