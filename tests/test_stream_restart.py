"""Restarting a stream from its checkpoint counts no row twice, and the
streamed result equals the batch result over the same rows."""

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from trisketch.operators.frequency import stream_prefix
from trisketch.plans import streams
from trisketch.sources.item_lines import item_stream_source, parse_item_lines
from trisketch.streaming.ingest import ingest_items, read_output
from trisketch.streaming.state import snapshot_aggregate

T0 = datetime.datetime(2026, 3, 2, 9, 0, 0)


def write_rows(spark, folder, name, rows):
    # made-up receiver rows for the test: good items, padding, junk and nulls
    os.makedirs(folder, exist_ok=True)
    table = pa.table(
        {
            "batch_id": pa.array([r[0] for r in rows], pa.int64()),
            "received_at": pa.array([r[1] for r in rows], pa.timestamp("us", tz="UTC")),
            "line": pa.array([r[2] for r in rows], pa.string()),
        }
    )
    pq.write_table(table, f"{folder}/{name}.parquet")


def batch_counts(spark, rows):
    df = spark.createDataFrame(rows, "batch_id BIGINT, received_at TIMESTAMP, line STRING")
    parsed = parse_item_lines(df).where(F.col("item").isNotNull())
    return sorted(parsed.groupBy("batch_id", "item").agg(F.count(F.lit(1)).alias("freq")).collect())


def stored_counts(spark, out):
    counts = read_output(spark, out, "counts").groupBy("batch_id", "item").agg(F.sum("freq").alias("freq"))
    return sorted(counts.collect())


def test_restart_counts_nothing_twice(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    first = [(b, T0, s) for b, s in [(0, "5"), (0, " 7\r"), (1, "+5"), (1, "x"), (2, None), (2, "")]]
    second = [(b, T0, s) for b, s in [(2, "5"), (3, "0007"), (1, "12.0"), (3, "99999999999999999999"), (0, "7")]]
    write_rows(spark, src, "part1", first)
    ingest_items(spark, item_stream_source(spark, src), out, ck, ("counts", "batch_rows", "quarantine"))
    assert stored_counts(spark, out) == batch_counts(spark, first)
    write_rows(spark, src, "part2", second)
    ingest_items(spark, item_stream_source(spark, src), out, ck, ("counts", "batch_rows", "quarantine"))
    assert stored_counts(spark, out) == batch_counts(spark, first + second)
    ingest_items(spark, item_stream_source(spark, src), out, ck, ("counts", "batch_rows", "quarantine"))
    assert stored_counts(spark, out) == batch_counts(spark, first + second)
    reasons = sorted(r["reason"] for r in read_output(spark, out, "quarantine").collect())
    assert reasons == ["blank", "not_integer", "not_integer", "not_integer", "null"]
    rows = read_output(spark, out, "batch_rows").agg(F.sum("n_rows"), F.sum("n_items")).first()
    assert tuple(rows) == (11, 6)


def ten_items(b, late=()):
    return [(b, T0, str(v)) for v in range(10)] + [(late_batch, T0, "77") for late_batch in late]


def test_cut_off_keeps_late_rows_and_prunes_the_rest(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    parts = [ten_items(0), ten_items(1), ten_items(2), ten_items(3, late=(1, 0)), ten_items(4)]
    for i, rows in enumerate(parts):
        write_rows(spark, src, f"part{i}", rows)
    source = item_stream_source(spark, src, max_files_per_trigger=1)
    ingest_items(spark, source, out, ck, ("counts",), threshold=15)
    counts = read_output(spark, out, "counts").groupBy("batch_id", "item").agg(F.sum("freq").alias("freq"))
    admitted = stream_prefix(counts, 15)
    assert {r.batch_id for r in admitted.collect()} == {0, 1}
    assert admitted.agg(F.sum("freq")).first()[0] == 22
    assert read_output(spark, out, "batch_rows").where("batch_id = 4").count() == 0


def test_replayed_micro_batch_does_not_bring_the_cut_off_forward(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), tmp_path / "ck"
    for i in range(2):
        write_rows(spark, src, f"part{i}", ten_items(i))
    source = item_stream_source(spark, src, max_files_per_trigger=1)
    ingest_items(spark, source, out, str(ck), ("counts",), threshold=35)
    # as if the run had ended before the second micro-batch was committed
    for name in ("1", ".1.crc"):
        (ck / "commits" / name).unlink(missing_ok=True)
    for i in range(2, 6):
        write_rows(spark, src, f"part{i}", ten_items(i))
    progress = ingest_items(spark, source, out, str(ck), ("counts",), threshold=35)
    assert progress.items >= 40
    counts = read_output(spark, out, "counts")
    assert stream_prefix(counts, 35).agg(F.sum("freq")).first()[0] == 40


def test_named_run_goes_on_after_new_files(spark, tmp_path):
    src, run = str(tmp_path / "item_stream.parquet"), tmp_path.name
    write_rows(spark, src, "part0", ten_items(0))
    assert streams.stream_length(spark, str(tmp_path), run).first()[0] == 10
    assert streams.batch_item_counts(spark, str(tmp_path), run).agg(F.sum("freq")).first()[0] == 10
    write_rows(spark, src, "part1", ten_items(1, late=(0,)))
    assert streams.stream_length(spark, str(tmp_path), run).first()[0] == 21
    assert streams.batch_item_counts(spark, str(tmp_path), run).agg(F.sum("freq")).first()[0] == 21


def test_complete_results_keep_two_folders(spark, tmp_path):
    src, out = str(tmp_path / "src"), tmp_path / "out"
    for i in range(6):
        write_rows(spark, src, f"part{i}", ten_items(i))
    items = parse_item_lines(item_stream_source(spark, src, max_files_per_trigger=1)).where("item is not null")
    total = snapshot_aggregate(spark, items.agg(F.count("*").alias("n")), str(out), str(tmp_path / "ck"), "n BIGINT")
    assert total.first()[0] == 60
    assert len(list(out.glob("slot=*"))) == 2


def test_streamed_sketch_equals_batch_sketch(spark, tmp_path):
    from trisketch.functions.hashing import HashDraw
    from trisketch.operators.sketch import count_sketch

    draws = [HashDraw(1237, 17, 4421, 97), HashDraw(4099, 2741, 3571, 1009), HashDraw(6007, 5003, 769, 6101)]
    src = str(tmp_path / "src")
    parts = [[(i, T0, str(v)) for v in range(i, 40, 3)] + [(i, T0, "oops")] for i in range(3)]
    for i, rows in enumerate(parts):
        write_rows(spark, src, f"part{i}", rows)
    stream = parse_item_lines(item_stream_source(spark, src, max_files_per_trigger=1)).where(F.col("item").between(5, 30))
    streamed = snapshot_aggregate(
        spark, count_sketch(stream.select("item"), draws, 8), str(tmp_path / "out"), str(tmp_path / "ck"),
        "row_idx INT, bucket INT, counter BIGINT, mass BIGINT",
    )
    everything = spark.createDataFrame([r for rows in parts for r in rows], "batch_id BIGINT, received_at TIMESTAMP, line STRING")
    batch = count_sketch(parse_item_lines(everything).where(F.col("item").between(5, 30)).select("item"), draws, 8)
    assert sorted(streamed.collect()) == sorted(batch.collect())
