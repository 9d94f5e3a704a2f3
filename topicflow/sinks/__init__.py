"""Sink targets: replay-safe tables, topics, bulk-index files, JDBC tables, console and text."""

from topicflow.sinks.index import HttpBulkIndexTarget
from topicflow.sinks.jdbc import JdbcTarget, ReplaySafeJdbcTarget
from topicflow.sinks.targets import BulkIndexTarget, ConsoleTarget, TableTarget, TextTarget, TopicTarget

__all__ = ["HttpBulkIndexTarget", "JdbcTarget", "ReplaySafeJdbcTarget", "BulkIndexTarget", "ConsoleTarget", "TableTarget", "TextTarget", "TopicTarget"]
