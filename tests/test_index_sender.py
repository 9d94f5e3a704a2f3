"""Bulk sending from the executors: per-document checks, retries and failures."""

import json
import os
import tempfile

import pytest

from topicflow.sinks.index import BulkIndexError, HttpBulkIndexTarget, send_documents


def _file_index(folder, refuse_once=(), reject=()):
    """A stand-in for a search index made up for the test: one file per document id.

    Ids in ``refuse_once`` get a 429 the first time; ids in ``reject`` always get a 400.
    """

    def send(body):
        lines = body.rstrip("\n").split("\n")
        items = []
        for action, source in zip(lines[0::2], lines[1::2]):
            doc_id = json.loads(action)["index"]["_id"]
            path = os.path.join(folder, doc_id.replace(":", "_") + ".json")
            marker = path + ".refused"
            if doc_id in reject:
                items.append({"index": {"_id": doc_id, "status": 400, "error": {"type": "mapper_parsing_exception"}}})
            elif doc_id in refuse_once and not os.path.exists(marker):
                open(marker, "w").close()
                items.append({"index": {"_id": doc_id, "status": 429}})
            else:
                with open(path, "w", encoding="utf-8") as f:
                    f.write(source)
                items.append({"index": {"_id": doc_id, "status": 201}})
        return {"errors": any(i["index"]["status"] >= 300 for i in items), "items": items}

    return send


def _stored(folder):
    return {n[:-5].replace("_", ":"): open(os.path.join(folder, n), encoding="utf-8").read()
            for n in os.listdir(folder) if n.endswith(".json")}


def test_retryable_items_are_sent_again(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    docs = spark.createDataFrame([(f"t:0:{i}", f'{{"m":"{i}"}}') for i in range(25)], "doc_id string, source string")
    target = HttpBulkIndexTarget("idx", _file_index(folder, refuse_once={"t:0:3", "t:0:17"}), docs_per_request=4,
                                 backoff_seconds=0)
    target.write_batch(docs.repartition(3), 0)
    target.write_batch(docs.repartition(2), 0)  # a replay overwrites with the same content
    assert _stored(folder) == {f"t:0:{i}": f'{{"m":"{i}"}}' for i in range(25)}


def test_other_item_errors_fail_the_write(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    docs = spark.createDataFrame([("t:0:1", "{}"), ("t:0:2", "{}")], "doc_id string, source string")
    target = HttpBulkIndexTarget("idx", _file_index(folder, reject={"t:0:2"}), backoff_seconds=0)
    with pytest.raises(Exception, match="mapper_parsing_exception"):
        target.write_batch(docs, 0)


def test_retries_run_out():
    def always_busy(body):
        n = len(body.rstrip("\n").split("\n")) // 2
        return {"errors": True, "items": [{"index": {"status": 503}}] * n}

    with pytest.raises(BulkIndexError, match="still refused"):
        send_documents([("a", "{}")], "idx", always_busy, max_retries=2, backoff_seconds=0)


def test_index_stream_with_retries_and_restart(spark, data_root, scratch):
    from pyspark.sql import functions as F

    from topicflow import schemas
    from topicflow.plans import logs
    from topicflow.sinks.targets import TableTarget
    from topicflow.sources.topic import read_topic_dump

    dump = f"{data_root}/odd/log_records.parquet"
    src = f"{scratch}/input"
    spark.read.parquet(dump).repartition(3).write.parquet(src)
    folder = tempfile.mkdtemp(prefix="run-")
    some_ids = {f"app-logs:{r.partition}:{r.offset}" for r in
                spark.read.parquet(dump).orderBy("offset").limit(20).collect()}
    index = HttpBulkIndexTarget("app-logs-index", _file_index(folder, refuse_once=some_ids), docs_per_request=500,
                                backoff_seconds=0)

    class HalfThenFail:
        """Send half of batch 1, then stop, as a crash in the middle of a bulk write would."""

        def __init__(self, target):
            self.target, self.fired = target, False

        def write_batch(self, docs, batch_id):
            if batch_id == 1 and not self.fired:
                self.fired = True
                self.target.write_batch(docs.where(F.xxhash64("doc_id") % 2 == 0), batch_id)
                raise RuntimeError("made-up failure in the middle of a bulk write")
            self.target.write_batch(docs, batch_id)

    job = logs.LogsToIndex(HalfThenFail(index), TableTarget(f"{scratch}/q", schemas.QUARANTINE_LOG))
    checkpoint = f"{scratch}/checkpoint"
    for _ in range(2):
        try:
            logs.run_job(job, read_topic_dump(spark, src, stream=True, max_files_per_trigger=1), checkpoint)
        except Exception as e:
            assert "made-up failure" in str(e)
    want = {r.doc_id: json.loads(r.source) for r in logs.indexed_documents(spark, f"{data_root}/odd").collect()}
    assert {k: json.loads(v) for k, v in _stored(folder).items()} == want
