"""Folders of text files as one sequence of lines."""

from __future__ import annotations

import os
import tempfile

from tempora.plans import payloads
from tempora.sources.text_files import read_folder_lines, stream_folder_lines
from tempora.streaming.timed_streams import payload_window_stream

#: Made-up files, not in the order of their names; the last line of one has no line end.
FILES = {"b +é.txt": "3000,x\r\n\n", "c/d.txt": "1000,late\n1000,late\n  \rodd\r\r\n", "a.txt": "".join(f"{1000 + i},{'y' * 50}\n" for i in range(200)),
         "b ,z.txt": "", "b.txt": "\n5000,end"}


def _folder() -> str:
    root = tempfile.mkdtemp(prefix="tempora-text-")
    for name, text in FILES.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    return root


def test_lines_are_numbered_in_file_order_without_gaps(spark):
    want = [*FILES["a.txt"].split("\n")[:-1], "3000,x", "", "", "5000,end", "1000,late", "1000,late", "  \rodd\r"]
    folder = _folder()
    for size in ("128m", "1k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            got = [tuple(r) for r in read_folder_lines(spark, folder).orderBy("line_no").collect()]
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert got == list(enumerate(want))


def test_payload_job_reads_a_text_folder(spark):
    result = payloads.payload_window_job(spark, "", text_path=_folder())
    assert {r["key_ms"]: r["count"] for r in result.collect() if r["key_ms"] in (1000, 3000)} == {1000: 1, 3000: 1}


def test_payload_stream_reads_a_text_folder(spark):
    folder, out = _folder(), tempfile.mkdtemp(prefix="tempora-text-out-")
    stream = payload_window_stream(stream_folder_lines(spark, folder))
    (stream.writeStream.format("parquet").option("path", f"{out}/rows").option("checkpointLocation", f"{out}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    assert (3000, 2000, 1, 1) in [tuple(r) for r in spark.read.schema(stream.schema).parquet(f"{out}/rows").collect()]
