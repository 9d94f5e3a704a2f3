"""Column expressions: white space, tokens and fields, keyed draws, JSON and records."""

from topicflow.functions.draw import keyed_draw, random_int
from topicflow.functions.records import encode_json, first_last_field, format_record, labelled_line
from topicflow.functions.text import (
    extract_cid,
    field_lookup,
    first_per_key,
    is_blank,
    is_valid_id,
    kv_pairs,
    nonempty_tokens,
    not_blank,
    pair_tokens,
    strip_quotes,
    tokens,
)

__all__ = [
    "encode_json",
    "extract_cid",
    "field_lookup",
    "first_last_field",
    "first_per_key",
    "format_record",
    "is_blank",
    "is_valid_id",
    "keyed_draw",
    "kv_pairs",
    "labelled_line",
    "nonempty_tokens",
    "not_blank",
    "pair_tokens",
    "random_int",
    "strip_quotes",
    "tokens",
]
