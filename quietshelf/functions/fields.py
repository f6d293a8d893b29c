"""Parse fields from a line of delimited text.

Spark's CSV reader applies one header to all files and cannot distinguish an empty extra field from
a missing one. These expressions preserve the field count, which determines if a line is loaded.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    decode,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    replace,
    substring,
    when,
)

# Matches the contents of a quoted field, including escaped (doubled) quotes.
_QUOTED_TEXT = '(?:[^"]++|"")*+'


def decode_line(line_bytes: Column, encoding: str) -> Column:
    """Decode bytes to a string. Invalid UTF-8 yields replacement characters, never an error."""
    if encoding == "UTF-8":
        return make_valid_utf8(line_bytes.cast("string"))
    return decode(line_bytes, encoding)


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into fields, preserving quotes. An unclosed quote is treated as literal text."""
    escaped_sep = re.escape(separator)
    field_pattern = f'((?:"{_QUOTED_TEXT}")?[^{escaped_sep}]*+){escaped_sep}'
    return regexp_extract_all(concat(line, lit(separator)), lit(field_pattern), 1)


def has_unclosed_quote(line: Column, separator: str) -> Column:
    """Check whether a line's last field starts with a quote that is not closed on that line."""
    return line.rlike(rf'(?:\A|{re.escape(separator)})"{_QUOTED_TEXT}\z')


def closes_quote(line: Column, separator: str) -> Column:
    """Check whether a continuation line correctly terminates an open quoted field."""
    return line.rlike(rf'\A{_QUOTED_TEXT}"(?:{re.escape(separator)}|\z)')


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and unescape the doubled quotes inside."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    content = substring(field, 2, length(field) - 2)
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)


def nullify_tokens(value: Column, tokens: Sequence[str]) -> Column:
    """Replace values that exactly match one of the tokens with null."""
    return when(~value.isin(*tokens), value)
