"""Column expressions that turn delivered field text into typed values.

All of them are built from Spark's own SQL functions, so they run inside
whole-stage code generation and never call back into Python.  They are safe
under ANSI mode: text that does not convert becomes NULL instead of failing
the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^ *-?[0-9]+ *\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# One element of a quote-aware list: a single-quoted string with backslash
# escapes, or unquoted text up to the next comma.  Possessive quantifiers keep
# matching iterative, so text of any length is safe.
_QUOTED_ITEM = r"'[^'\\]*+(?:\\.[^'\\]*+)*+'"
_UNQUOTED_ITEM = r"[^,']*+"
_ITEM = f"(?:{_QUOTED_ITEM}|{_UNQUOTED_ITEM})"
QUOTED_LIST_PATTERN = rf"^{_ITEM}(?:,{_ITEM})*+\z"


# The same conversions as SQL text over an expression ``{x}``; building a wide
# projection from text costs one parser call per column instead of one call
# per expression node.  The usual texts, plain numbers and empty lists, are told
# apart first, since patterns and splitting cost many times more.
SQL_TEMPLATES = {
    "long": "CASE WHEN CAST(try_cast({x} AS BIGINT) AS STRING) = {x} THEN try_cast({x} AS BIGINT) "
            "WHEN {x} RLIKE r'" + INTEGER_PATTERN + "' THEN try_cast(trim({x}) AS BIGINT) END",
    "date": "CASE WHEN {x} RLIKE r'" + DATE_PATTERN + "' THEN try_cast({x} AS DATE) END",
    "timestamp": "CASE WHEN {x} RLIKE r'" + TIMESTAMP_PATTERN + "' THEN try_cast({x} AS TIMESTAMP) END",
    "list": "CASE WHEN {x} = '[]' THEN array('') ELSE split(translate({x}, '[]', ''), ',', -1) END",
    "string": "{x}",
}


def sql_convert(expr: str, typ: str) -> str:
    """SQL text converting the text expression ``expr`` to catalog type ``typ``."""
    return SQL_TEMPLATES[typ].replace("{x}", f"({expr})")


def sql_normal(expr: str, typ: str) -> str:
    """SQL text for the text that stands for all texts with the same value of catalog type ``typ``."""
    if typ == "list":
        return f"concat('[', translate({expr}, '[]', ''), ']')"
    return f"CAST({sql_convert(expr, typ)} AS STRING)"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: Column | str) -> Column:
    """An empty field means a missing value."""
    c = _c(c)
    return F.when(c != "", c)


def to_long(c: Column | str) -> Column:
    """Decimal integer text (optional spaces and minus) to a 64-bit integer.

    Fractions, ratios such as ``16:9`` and values outside the signed 64-bit
    range give NULL.
    """
    c = _c(c)
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c).try_cast("long"))


def to_date(c: Column | str) -> Column:
    """``YYYY-MM-DD`` text to a date; any other text, or an impossible day, gives NULL."""
    c = _c(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def to_timestamp(c: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` wall-clock text to a timestamp, without zone conversion.

    ``0000-00-00 00:00:00`` and other impossible times give NULL.
    """
    c = _c(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp"))


def split_list(c: Column | str) -> Column:
    """The loader's list rule: drop every square bracket, then split on commas.

    ``[]`` gives one empty string, quote marks stay inside elements and a
    comma inside quotes still splits.  NULL stays NULL.
    """
    return F.split(F.regexp_replace(_c(c), r"[\[\]]", ""), ",", -1)


def quoted_list(c: Column | str) -> Column:
    """Quote-aware list parsing.

    ``[]`` is an empty array; elements are separated by commas outside
    single quotes; a quoted element loses its quotes and reads ``\\'`` as
    ``'`` and ``\\\\`` as ``\\``; unquoted elements are kept exactly as
    written.  Text not enclosed in one pair of brackets, or with an unclosed
    quote, gives NULL.
    """
    c = _c(c)
    body = F.substring(c, F.lit(2), F.length(c) - 2)
    items = F.regexp_extract_all(
        F.concat(F.lit(","), body), F.lit(rf",({_QUOTED_ITEM}|{_UNQUOTED_ITEM})"), 1
    )
    unquoted = F.transform(
        items,
        lambda x: F.when(
            x.startswith("'"),
            F.regexp_replace(F.substring(x, F.lit(2), F.length(x) - 2), r"\\(['\\])", "$1"),
        ).otherwise(x),
    )
    return (
        F.when(c.isNull(), F.lit(None))
        .when(c == "[]", F.array().cast("array<string>"))
        .when(c.startswith("[") & c.endswith("]") & (F.length(c) > 1) & body.rlike(QUOTED_LIST_PATTERN), unquoted)
    )


def url_host(c: Column | str) -> Column:
    """Host of a URL: text after ``://`` up to ``/``, ``?``, ``#`` or the end,
    lower-cased, one leading ``www.`` removed.  NULL when there is no ``://``."""
    c = _c(c)
    host = F.lower(F.regexp_extract(c, r"://([^/?#]*)", 1))
    host = F.regexp_replace(host, r"^www\.", "")
    return F.when(c.contains("://"), host)


def url_path(c: Column | str) -> Column:
    """Path of a URL: the part after the host up to ``?`` or ``#``; ``/`` when empty."""
    c = _c(c)
    after_scheme = F.when(c.contains("://"), F.regexp_extract(c, r"://[^/?#]*(.*)$", 1)).otherwise(c)
    path = F.regexp_extract(after_scheme, r"^([^?#]*)", 1)
    return F.when(c.isNull(), F.lit(None)).when(path == "", F.lit("/")).otherwise(path)


def strip_namespace(c: Column | str) -> Column:
    """Remove one leading ``ym:pv:`` or ``ym:s:`` from a field name."""
    return F.regexp_replace(_c(c), r"^ym:(pv|s):", "")


def strip_bom(c: Column | str) -> Column:
    """Remove one leading byte order mark (U+FEFF)."""
    return F.regexp_replace(_c(c), r"^\uFEFF", "")


def utf8_length(c: Column | str) -> Column:
    """Length of text in UTF-8 bytes."""
    return F.octet_length(_c(c))
