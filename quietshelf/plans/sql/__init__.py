"""Reference DuckDB SQL that the tests use to compute each query's expected result.

The statements favor clarity over performance, and no job runs them. In a SQL template,
``{{name}}`` expands to another file's statement and ``{{macro argument}}`` expands a macro.
"""

import re
from importlib.resources import files

_WHITESPACE = r"[\t-\r\x{85}\pZ]+"

# In each macro, @ is the placeholder for the argument.
_MACROS = {
    "strip": f"regexp_replace(@, '^{_WHITESPACE}|{_WHITESPACE}$', '', 'g')",
    "squeeze": "regexp_replace(upper(replace(@, 'ß', 'ss')), '[^A-Z0-9]', '', 'g')",
    "normal_isbn": "CASE WHEN length({{squeeze @}}) IN (10, 13) THEN {{squeeze @}} END",
    "edition": (
        "CASE WHEN regexp_full_match(@, '[0-9]{9}[0-9X]') THEN left(@, 9)"
        " WHEN regexp_full_match(@, '978[0-9]{10}') THEN substr(@, 4, 9) ELSE @ END"
    ),
    "title_stem": "nullif({{squeeze split_part(@, ':', 1)}}, '')",
    "author_stem": "nullif({{squeeze regexp_extract(@, '^[^/,]*')}}, '')",
    "number": (
        r"CASE WHEN regexp_full_match(@, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')"
        " AND isfinite(try_cast(@ AS DOUBLE)) THEN try_cast(@ AS DOUBLE) END"
    ),
    "visibility": "log10(CASE WHEN @ >= 0 THEN @::DOUBLE + 1 END)",
    "rounded": "round_even(@ * 100, 0) / 100",
    # Sum as scaled integers to avoid the floating-point error of avg and favg.
    "rounded_mean": "{{rounded sum((@ * 2 ** 56)::HUGEINT)::DOUBLE / 2 ** 56 / count(@)}}",
    "field": "fields[list_position(header, @)]",
    "reread": (
        r"CASE WHEN regexp_full_match(@, '[\x00-\xFF]*[\x80-\xFF][\x00-\xFF]*')"
        " THEN try(decode(unhex("
        "array_to_string([printf('%02x', unicode(c)) FOR c IN regexp_extract_all(@, '(?s).')], '')"
        "))) END"
    ),
    "utc": "make_timestamp(epoch_us(@))",
}


def _expand_macros(template: str) -> str:
    def expand_placeholder(match: re.Match) -> str:
        name, argument = match.groups()
        expanded = (
            _expand_macros(_MACROS[name].replace("@", argument))
            if argument
            else build_statement(name)
        )
        return f"({expanded})"

    return re.sub(r"\{\{(\w+)(?: (.+?))?\}\}", expand_placeholder, template)


def build_statement(name: str) -> str:
    """Return the fully expanded SQL for a query, reading views named after the source tables."""
    return _expand_macros(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def has_statement(name: str) -> bool:
    """Return whether a query has reference SQL; estimates and most models are tested separately."""
    return files(__name__).joinpath(f"{name}.sql").is_file()
