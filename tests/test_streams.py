"""Stream forms: Spark's micro-batch watermark, and the exact restartable streams."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from tables import log_record_rows, readings_table, stage_batches, stage_files

from tempora.plans import log_monitoring as lm
from tempora.plans import timed_readings as tr
from tempora.sinks import documents
from tempora.sources import broker
from tempora.streaming import count_window_stream, log_stream

EPOCH = dt.datetime(1970, 1, 1)


def _records(batches: list[list[tuple[int, str]]]) -> list[list[tuple]]:
    """Broker records for batches of (epoch second, type) rows, offsets in arrival order."""
    out, offset = [], 0
    for batch in batches:
        rows = []
        for sec, kind in batch:
            line = f"{EPOCH + dt.timedelta(seconds=sec):%Y-%m-%d %H:%M:%S},{kind},x"
            [row] = log_record_rows([line], start=EPOCH + dt.timedelta(seconds=sec))
            rows.append(row[:4] + (offset,) + row[5:])
            offset += 1
        out.append(rows)
    return out


def _window_stream(spark, batches, threshold=None):
    folder = tempfile.mkdtemp(prefix="tempora-stream-")
    stage_batches(spark, _records(batches), broker.RECORD_SCHEMA, f"{folder}/in")
    stream = broker.read_record_stream(spark, f"{folder}/in", max_files_per_trigger=1)
    query = (log_stream.error_window_stream(stream, threshold=threshold).writeStream
             .format("memory").queryName(f"w{abs(hash(folder)) % 10**8}")
             .option("checkpointLocation", f"{folder}/cp").trigger(availableNow=True).start())
    query.awaitTermination()
    rows = spark.sql(f"select * from w{abs(hash(folder)) % 10**8}").collect()
    return sorted((int((r["window_start"] - EPOCH).total_seconds()), r["count"]) for r in rows)


def test_non_error_row_advances_stream_watermark(spark):
    assert _window_stream(spark, [[(101, "error")], [(200, "info")]]) == [(100, 1)]


def test_row_behind_watermark_counts_while_window_open(spark):
    batches = [[(113, "info")], [(113, "info")], [(101, "error")], [(300, "info")]]
    assert _window_stream(spark, batches) == [(100, 1)]


def test_micro_batch_watermark_lags_one_batch(spark):
    batches = [[(101, "error"), (200, "info")], [(102, "error")], [(103, "error")], [(300, "info")]]
    assert _window_stream(spark, batches) == [(100, 2)]


def test_log_monitor_restart_equals_replay(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    records = broker.read_records(spark, f"{tables}/log_records.parquet")
    want = sorted(tuple(r) for r in lm.log_monitor_job(spark, tables).collect())
    for stop_after in (1, 3):
        folder = tempfile.mkdtemp(prefix="tempora-monitor-")
        parts = stage_files(records, broker.ARRIVAL_ORDER, f"{folder}/staged", 5)
        monitor = log_stream.LogMonitor(spark, f"{folder}/detail", f"{folder}/metrics",
                                        f"{folder}/state", emitted_path=f"{folder}/emitted")
        os.makedirs(f"{folder}/source")
        for chunk in (parts[:stop_after], parts[stop_after:]):
            for path in chunk:
                shutil.copy2(path, f"{folder}/source/")
            stream = broker.read_record_stream(spark, f"{folder}/source", max_files_per_trigger=1)
            monitor.start(stream, f"{folder}/cp", trigger={"availableNow": True}).awaitTermination()
        monitor.close_all()
        got = sorted(tuple(r) for r in monitor.stored_metrics().collect())
        assert got == want
        assert sorted(tuple(r) for r in monitor.emitted_metrics().collect()) == want
        details = documents.read_documents(spark, f"{folder}/detail", documents.DETAIL_INDEX)
        assert details.count() == lm.log_event_parse(spark, tables).count()


def test_count_window_stream_equals_batch(spark):
    rows = [(i, 1000 + i, "ch-0", None if i % 11 == 0 else (i * 37) % 101 - 50) for i in range(437)]
    rows += rows[100:120]  # redelivered copies, made up for the test
    folder_tables = readings_table(spark, rows)
    want = sorted(tuple(r) for r in tr.count_window_max_job(spark, folder_tables).collect())
    want_keyed = sorted(tuple(r) for r in tr.keyed_count_window_max(spark, folder_tables).collect())
    readings = tr.load_readings(spark, folder_tables)
    for files in (3, 7):
        folder = tempfile.mkdtemp(prefix="tempora-count-")
        stage_files(readings, ["seq"], f"{folder}/in", files)
        for keyed in (False, True):
            stream = (spark.readStream.schema(tr.READING_SCHEMA).option("maxFilesPerTrigger", 1)
                      .parquet(f"{folder}/in").where(F.col("value").isNotNull()))
            if keyed:
                stream = stream.withColumn("key", tr.modulo_key())
            tag = "k" if keyed else "g"
            job = count_window_stream.CountWindowMax(spark, f"{folder}/out-{tag}", f"{folder}/state-{tag}",
                                                     keys=["key"] if keyed else None)
            job.start(stream, f"{folder}/cp-{tag}", trigger={"availableNow": True}).awaitTermination()
            got = job.results()
            cols = ["key", "window_no", "max_value", "last_seq"] if keyed else \
                ["window_no", "max_value", "last_seq"]
            assert sorted(tuple(r) for r in got.select(*cols).collect()) == (want_keyed if keyed else want)


def test_detail_stream_rerun_leaves_one_document_per_record(spark):
    folder = tempfile.mkdtemp(prefix="tempora-detail-")
    stage_batches(spark, _records([[(101, "error"), (102, "info")], [(103, "warn")]]),
                  broker.RECORD_SCHEMA, f"{folder}/in")
    for checkpoint in ("cp-1", "cp-2"):
        stream = broker.read_record_stream(spark, f"{folder}/in", max_files_per_trigger=1)
        log_stream.detail_document_stream(stream, f"{folder}/index", f"{folder}/{checkpoint}",
                                          trigger={"availableNow": True}).awaitTermination()
    docs = documents.read_documents(spark, f"{folder}/index", documents.DETAIL_INDEX)
    assert docs.count() == 3


def test_early_firing_stream_equals_replay(spark):
    import random

    from tempora.streaming import firing_stream

    rng = random.Random(11)
    # Readings in arrival order with out-of-order and late event times, made up for the test.
    rows, t = [], 5_000_000
    for seq in range(600):
        t += rng.choice([300, 700, 1000, 1500])
        lag = rng.choice([0, 0, 0, 800, 4000, 25_000])
        rows.append((seq, t - lag, "ch-0", seq % 5))
    rows += rows[40:55]
    tables = readings_table(spark, rows)
    want = sorted(tuple(r) for r in tr.early_firing_window_job(spark, tables).collect())
    readings = tr.load_readings(spark, tables)
    for files in (2, 5):
        folder = tempfile.mkdtemp(prefix="tempora-firing-")
        stage_files(readings, ["seq"], f"{folder}/in", files)
        stream = (spark.readStream.schema(tr.READING_SCHEMA).option("maxFilesPerTrigger", 1)
                  .parquet(f"{folder}/in"))
        job = firing_stream.EarlyFiring(spark, f"{folder}/out", f"{folder}/state")
        job.start(stream, f"{folder}/cp", trigger={"availableNow": True}).awaitTermination()
        job.close_all()
        assert sorted(tuple(r) for r in job.results().collect()) == want


def test_payload_stream_survives_extreme_times(spark):
    from tempora.plans.payloads import LINE_SCHEMA
    from tempora.streaming.timed_streams import payload_window_stream

    folder = tempfile.mkdtemp(prefix="tempora-extreme-times-")
    rows = [(1, "1000,ab"), (2, "9000000000000000000,x"), (3, "-9000000000000000000,xyz"), (4, "1000,c")]
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/in")
    stream = payload_window_stream(spark.readStream.schema(LINE_SCHEMA).parquet(f"{folder}/in"))
    (stream.writeStream.format("parquet").option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/cp")
     .trigger(availableNow=True).start().awaitTermination())
    # The far past is late, as Spark's watermark starts in 1970, and no line closes the window of the far future.
    assert [tuple(r) for r in spark.read.schema(stream.schema).parquet(f"{folder}/out").collect()] == [(1000, 0, 3, 2)]


def test_missing_state_fails(spark):
    from pyspark.sql import types as T

    from tempora.streaming.state import BatchState

    schema = T.StructType([T.StructField("n", T.LongType())])
    state = BatchState(spark, tempfile.mkdtemp(prefix="tempora-state-"))
    assert state.read("windows", 0, schema).count() == 0
    state.write("windows", 0, spark.range(3).toDF("n"))
    assert state.read("windows", 1, schema).count() == 3
    with pytest.raises(RuntimeError, match="missing"):
        state.read("windows", 2, schema)


def test_slices_come_in_files_for_several_tasks(spark):
    from tempora.plans.stream_replays import arrivals

    readings = spark.range(250_000, numPartitions=1)
    source = next(arrivals(readings, F.col("id"), tempfile.mkdtemp(prefix="tempora-slices-") + "/source", slices=2))
    files = spark.read.parquet(source).groupBy(F.input_file_name()).count().collect()
    # Half of the readings, about; the cut between slices is approximate.
    assert len(files) == 2 and max(r["count"] for r in files) == 100_000
