"""Strict reading of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType


STRICT = {"allowSingleQuotes": "false"}


def is_whole_json(text: Column) -> Column:
    """Whether all of ``text`` is one JSON value; null for null.

    Spark's parsers take the first value and ignore what follows.  So the text is read as the
    first of two array elements, the second being its own checksum: other text, closing
    brackets included, moves the checksum away from there.
    """
    mark = F.md5(text.cast("binary"))
    marked = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), ArrayType(StringType()), STRICT)
    return F.when(text.isNotNull(), F.coalesce((F.size(marked) == 2) & (marked[1] == mark), F.lit(False)))


def json_object(body: Column | str, schema: StructType) -> Column:
    """The JSON object that ``body`` holds, null unless the whole text is one."""
    body = F.col(body) if isinstance(body, str) else body
    inside = F.from_json(F.concat(F.lit("["), body, F.lit("]")), ArrayType(schema), STRICT)
    return F.when(is_whole_json(body) & (F.size(inside) == 1), inside[0])
