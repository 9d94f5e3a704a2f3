"""Checkpointed micro-batch runners and fan-out delivery."""

from topicflow.streaming.runner import fan_out, run

__all__ = ["fan_out", "run"]
