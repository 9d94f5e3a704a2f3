"""Record-level expressions: JSON encoding, entity fields and text rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from topicflow.functions._cols import as_col


def encode_json(fields, ignore_null_fields: bool = True) -> Column:
    """Serialise columns as one JSON object, keeping the given field order.

    ``fields`` is a list of column names or ``(json_name, Column)`` pairs. Null fields are
    omitted unless ``ignore_null_fields`` is False.
    """
    cols = []
    for f in fields:
        if isinstance(f, tuple):
            name, c = f
            cols.append(as_col(c).alias(name))
        else:
            cols.append(F.col(f"`{f}`").alias(f))
    opts = {"ignoreNullFields": "true" if ignore_null_fields else "false"}
    return F.to_json(F.struct(*cols), opts)


def first_last_field(c, sep: str = ","):
    """``(first, last)`` fields of a separated line, dropping trailing empty fields first.

    Matches splitting at every separator and discarding trailing empty strings: ``a,b,c``
    gives ``(a, c)``, ``a,`` gives ``(a, a)``, ``,b`` gives ``('', b)``, and a line that
    is empty or only separators gives ``('', '')``. Fields are not trimmed.
    """
    line = as_col(c)
    # \z is the absolute end of the text ($ would also match before a final newline).
    trimmed = F.rtrim(line, F.lit(sep)) if len(sep) == 1 else F.regexp_replace(line, F.lit(f"(?:{_re_escape(sep)})+\\z"), F.lit(""))
    return F.substring_index(trimmed, sep, 1), F.substring_index(trimmed, sep, -1)


def labelled_line(label: str, type_name: str, fields) -> Column:
    """Render ``label> Type(f1,f2,...)``, inserting the field texts without quoting.

    A null field prints as ``null``.
    """
    parts = [F.lit(f"{label}> {type_name}(")]
    for i, f in enumerate(fields):
        if i:
            parts.append(F.lit(","))
        parts.append(F.coalesce(as_col(f).cast("string"), F.lit("null")))
    parts.append(F.lit(")"))
    return F.concat(*parts)


def _re_escape(s: str) -> str:
    import re

    return re.escape(s)


def format_record(template: str, fields) -> Column:
    """Fill a ``printf``-style template (``%s``, ``%d``) from columns, e.g. for text output.

    A null field prints as ``null``. Values are inserted as they are, with no quoting, so
    this is for rendering text, never for building SQL; sinks bind values instead.
    """
    return F.format_string(template, *[as_col(f) for f in fields])
