"""Column expressions over log message text.

Two white-space rules are in play and they differ on purpose:

- A message or id is *blank* under Java's ``Character.isWhitespace`` rule (U+0009-U+000D,
  U+001C-U+001F, U+0020, U+1680, U+2000-U+2006, U+2008-U+200A, U+2028, U+2029, U+205F,
  U+3000). No-break spaces (U+00A0, U+2007, U+202F) are not white space.
- Tokens are split at the six ASCII white-space characters only: space, tab, LF, VT, FF,
  CR. Other Unicode spaces stay inside tokens.

All functions return ``Column`` expressions that run inside Spark's generated code; none
of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from topicflow.functions._cols import as_col

# Java's white-space class as a regular expression (Spark evaluates rlike with
# java.util.regex, where \P{javaWhitespace} is "not Character.isWhitespace").
_NOT_JAVA_WHITESPACE = r"\P{javaWhitespace}"

# The ASCII white-space characters that separate tokens.
TOKEN_SEPARATORS = " \t\n\u000b\f\r"
_TOKEN_SPLIT_REGEX = "[ \\t\\n\\x0B\\f\\r]"


def is_blank(c) -> Column:
    """True for null, empty, or text made only of Java white space."""
    c = as_col(c)
    return c.isNull() | ~c.rlike(_NOT_JAVA_WHITESPACE)


def not_blank(c) -> Column:
    """True for text holding at least one character that is not Java white space."""
    c = as_col(c)
    return c.isNotNull() & c.rlike(_NOT_JAVA_WHITESPACE)


def tokens(c) -> Column:
    """Split text at every ASCII white-space character, keeping empty tokens.

    Quotes do not group: ``cid:'a b'`` gives ``cid:'a`` and ``b'``.
    """
    return F.split(as_col(c), _TOKEN_SPLIT_REGEX)


def nonempty_tokens(c) -> Column:
    """The non-empty tokens of ``c`` in order (empty array for null-free blank text)."""
    return F.filter(tokens(c), lambda t: t != F.lit(""))


def pair_tokens(c) -> Column:
    """Tokens that contain a colon, in order."""
    return F.filter(tokens(c), lambda t: F.instr(t, ":") > 0)


def strip_quotes(c) -> Column:
    """Remove every single quote; double quotes and other punctuation stay."""
    return F.replace(as_col(c), F.lit("'"), F.lit(""))


def _spaced(c) -> Column:
    # Map every token separator to a space and prefix one, so that " key:" marks the
    # start of a token whose text before the first colon is exactly "key".
    return F.concat(F.lit(" "), F.translate(as_col(c), TOKEN_SEPARATORS, " " * len(TOKEN_SEPARATORS)))


def field_lookup(c, key: str, default: str | None = "0") -> Column:
    """Value of the last ``key:value`` token of ``c`` whose key equals ``key``.

    The key is the text before a token's first colon and is compared exactly. The value
    is the rest of the token with single quotes removed; it may be empty. ``default`` is
    returned when no token has that key. A null message gives the default too.

    This scans the text with string searches instead of building a map of all pairs, so
    it stays linear in the message length.
    """
    if ":" in key or any(ch in key for ch in TOKEN_SEPARATORS):
        # A key never holds a colon or a separator, so nothing can match.
        return F.lit(default).cast("string")
    marker = F.lit(f" {key}:")
    spaced = _spaced(c)
    after_last = F.substring_index(spaced, f" {key}:", -1)
    value = strip_quotes(F.substring_index(after_last, " ", 1))
    return F.when(F.contains(spaced, marker), value).otherwise(F.lit(default))


def extract_cid(c, default: str = "0") -> Column:
    """The client id of a log message: the last ``cid:`` token's value, else ``default``."""
    return field_lookup(c, "cid", default)


def is_valid_id(c, sentinels=("0", "null")) -> Column:
    """An id is valid when it is not blank and not exactly one of ``sentinels``."""
    c = as_col(c)
    return not_blank(c) & ~c.isin(*sentinels)


def kv_pairs(c) -> Column:
    """Array of ``struct(key, value)``, one per distinct key, the last occurrence winning.

    Tokens come from :func:`tokens`; those holding a colon are split at the first colon
    and single quotes are removed from the value. Keys are case-sensitive. The pairs are
    sorted by key and by position (latest first) inside the row, and the first entry of
    each key is kept, so no shuffle and no quadratic scan is needed.
    """
    pairs = F.transform(
        pair_tokens(c),
        lambda t, i: F.struct(
            F.substring_index(t, ":", 1).alias("key"),
            (-i).alias("neg_pos"),
            strip_quotes(F.substr(t, F.instr(t, ":") + 1)).alias("value"),
        ),
    )
    # Natural struct ordering: by key, then by negated position (latest first).
    return F.sort_array(pairs)


def first_per_key(sorted_pairs) -> Column:
    """Keep the first element of each run of equal keys in an array sorted by key.

    Each element is paired with the key of the element before it (a shifted copy of the
    key array), so the array is read a fixed number of times, never once per element.
    """
    s = as_col(sorted_pairs)
    previous_keys = F.concat(F.array(F.lit(None).cast("string")), F.transform(s, lambda x: x["key"]))
    paired = F.zip_with(s, previous_keys, lambda x, prev: F.struct(x.alias("x"), prev.alias("prev")))
    kept = F.filter(paired, lambda e: e["x"].isNotNull() & (e["prev"].isNull() | (e["prev"] != e["x"]["key"])))
    return F.transform(kept, lambda e: F.struct(e["x"]["key"].alias("key"), e["x"]["value"].alias("value")))
