"""topicflow: streaming and batch ETL over JSON events and application logs on Spark.

Every transformation is a DataFrame or Spark SQL expression that works unchanged on a
batch table or a Structured Streaming DataFrame. Records are read from message topics
(or dumps of them), decoded into typed columns, enriched with `key:value` fields taken
from log text, filtered, reproducibly sampled and delivered to tables, topics, search
indexes or the console with checkpointed recovery.

Sub-packages:

- ``functions``: column expressions (blank tests, tokenising, field lookup, keyed draws,
  JSON encoding, record formatting).
- ``operators``: DataFrame -> DataFrame steps (decode, de-duplicate, filter, enrich).
- ``sources``: topic readers (batch and stream), collections and generated tables.
- ``sinks``: replay-safe table writes, topic publishing, bulk index files, console.
- ``streaming``: checkpointed micro-batch runners and fan-out.
- ``plans``: the end-to-end jobs built from the pieces above.
"""

__version__ = "0.1.0"
