"""Readers: topic dumps and topics (batch or stream), collections and generated tables."""
