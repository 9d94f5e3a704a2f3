"""Send documents to a search index with the bulk API, from the executors.

Each task turns its rows into bulk requests of at most ``docs_per_request`` documents
(an action line followed by a source line per document) and sends them itself, so no
data passes through the driver. Every response is checked item by item:

- items that succeeded (any 2xx status) are done;
- items refused with a retryable status (429, 502, 503, 504) are sent again, with
  back-off, up to ``max_retries`` times;
- any other item error, or retries running out, fails the task with the item's error,
  so a Spark retry or a stream restart sends the batch again. Documents carry stable
  ids, so sending one again overwrites it with the same content.

``send`` is a function ``(ndjson_text) -> response dict`` in the shape of the bulk API
response (``{"errors": bool, "items": [{"index": {"_id", "status", "error"}}]}``). The
default posts to ``hosts`` over HTTP with basic authentication; tests and other clients
inject their own.
"""

from __future__ import annotations

import base64
import json
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RETRYABLE = {429, 502, 503, 504}


class BulkIndexError(RuntimeError):
    """A document could not be indexed."""


def http_sender(hosts: list[str], user: str | None = None, password: str | None = None, timeout: float = 60.0):
    """A bulk sender posting to the first reachable host (tried in order per request)."""

    def send(body: str) -> dict:
        import urllib.request

        headers = {"Content-Type": "application/x-ndjson"}
        if user is not None:
            token = base64.b64encode(f"{user}:{password or ''}".encode()).decode()
            headers["Authorization"] = f"Basic {token}"
        last = None
        for host in hosts:
            req = urllib.request.Request(f"{host.rstrip('/')}/_bulk", data=body.encode("utf-8"), headers=headers)
            try:
                with urllib.request.urlopen(req, timeout=timeout) as resp:
                    return json.loads(resp.read().decode("utf-8"))
            except OSError as e:
                last = e
        raise BulkIndexError(f"no index host reachable: {last}")

    return send


def _request_body(index: str, docs: list[tuple[str, str]]) -> str:
    lines = []
    for doc_id, source in docs:
        lines.append(json.dumps({"index": {"_index": index, "_id": doc_id}}, ensure_ascii=False))
        lines.append(source)
    return "\n".join(lines) + "\n"


def send_documents(docs: list[tuple[str, str]], index: str, send, max_retries: int = 5,
                   backoff_seconds: float = 0.5) -> None:
    """Index ``(doc_id, source)`` pairs, retrying retryable item failures."""
    pending = list(docs)
    for attempt in range(max_retries + 1):
        response = send(_request_body(index, pending))
        items = response.get("items", [])
        if len(items) != len(pending):
            raise BulkIndexError(f"bulk response has {len(items)} items for {len(pending)} documents")
        retry = []
        for (doc_id, source), item in zip(pending, items):
            result = next(iter(item.values()))
            status = int(result.get("status", 0))
            if 200 <= status < 300:
                continue
            if status in RETRYABLE:
                retry.append((doc_id, source))
                continue
            raise BulkIndexError(f"document {doc_id} failed with status {status}: {result.get('error')}")
        if not retry:
            return
        pending = retry
        time.sleep(backoff_seconds * (2 ** attempt))
    raise BulkIndexError(f"{len(pending)} documents still refused after {max_retries} retries")


class HttpBulkIndexTarget:
    """Index ``(doc_id, source)`` rows into ``index`` from each task."""

    def __init__(self, index: str, send, docs_per_request: int = 1000, max_retries: int = 5,
                 backoff_seconds: float = 0.5):
        self.index, self.send = index, send
        self.docs_per_request, self.max_retries, self.backoff_seconds = docs_per_request, max_retries, backoff_seconds

    def write_batch(self, docs: DataFrame, batch_id: int) -> None:
        index, send, size = self.index, self.send, self.docs_per_request
        retries, backoff = self.max_retries, self.backoff_seconds

        def send_partition(rows) -> None:
            chunk = []
            for r in rows:
                chunk.append((r[0], r[1]))
                if len(chunk) >= size:
                    send_documents(chunk, index, send, retries, backoff)
                    chunk = []
            if chunk:
                send_documents(chunk, index, send, retries, backoff)

        docs.select(F.col("doc_id"), F.col("source")).foreachPartition(send_partition)
