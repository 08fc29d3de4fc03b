"""CSV record expressions for topic messages and the source dump.

A record is one line of comma-separated fields.  A field that starts with a
double quote runs to its closing quote; two quotes inside stand for one and
the field may hold commas and line breaks.  Any other field is kept exactly.
Everything here is a built-in regular-expression expression, so decoding and
validation run inside the JVM on every executor, for tables and streams alike.

Possessive quantifiers keep the Java regex engine from recursing once per
character, so titles of many thousand characters are safe.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracklab.config import SOURCE_COLUMNS

# A quoted field (closed), and an unquoted field (possibly empty).
QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
UNQUOTED_FIELD = r'(?:[^",\r\n][^,\r\n]*+)?'
FIELD = f"(?:{QUOTED_FIELD}|{UNQUOTED_FIELD})"
# Every quoted field closes and is followed by a separator or the end.
WELL_FORMED = rf"^{FIELD}(?:[,\r\n]{FIELD})*+\z"
# One field at a time, each preceded by its comma (a comma is prepended).
FIELD_TOKEN = rf"\G,({QUOTED_FIELD}|{UNQUOTED_FIELD})"
# A quoted field that starts a field, used to blank out quoted content.
LEADING_QUOTED = rf"(^|[,\r\n]){QUOTED_FIELD}"

# Verdicts of a message, in the order they are tested.
NULL_VALUE = "null_value"
INVALID_UTF8 = "invalid_utf8"
EMPTY = "empty"
UNCLOSED_QUOTE = "unclosed_quote"
MULTIPLE_RECORDS = "multiple_records"
WRONG_WIDTH = "wrong_width"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_field(c) -> Column:
    """Minimal CSV quoting: quote only fields holding a comma, quote, CR or LF."""
    c = _col(c)
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.rlike(r'[,"\r\n]'), quoted).otherwise(F.coalesce(c, F.lit("")))


def encode_record(cols, strip: bool = True) -> Column:
    """Join fields into one minimally quoted record; NULL is written empty.

    With strip, white space around the whole record is removed, as the
    producer does before sending.
    """
    rec = F.concat_ws(",", *[quote_field(c) for c in cols])
    if strip:
        rec = F.regexp_replace(rec, r"^\s+|\s+\z", "")
    return rec


def _text(value) -> Column:
    return _col(value).cast("string")


def blank_quoted(text: Column) -> Column:
    """The record with every quoted field replaced by one plain character.

    Commas and line breaks left are then exactly the unquoted ones, and a
    quoted field, even an empty one, still counts as text.
    """
    return F.regexp_replace(text, LEADING_QUOTED, "$1q")


def record_width(text: Column) -> Column:
    """Number of fields of a well-formed single record."""
    bare = blank_quoted(text)
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + F.lit(1)


def reject_reason(value, width: int = len(SOURCE_COLUMNS)) -> Column:
    """Why a message is rejected, or NULL when it is a valid record.

    `value` is BINARY (or text).  Reasons are tested in this order: null,
    invalid UTF-8, empty or blank, a quote that never closes properly, an
    unquoted line break followed by more text, a field count other than width.
    """
    v = _col(value)
    text = _text(value)
    return (F.when(v.isNull(), F.lit(NULL_VALUE))
            .when(~F.is_valid_utf8(text), F.lit(INVALID_UTF8))
            .when(text.rlike(r"^\s*\z"), F.lit(EMPTY))
            .when(~text.rlike(WELL_FORMED), F.lit(UNCLOSED_QUOTE))
            .when(blank_quoted(text).rlike(r"[\r\n]+[^\r\n]"), F.lit(MULTIPLE_RECORDS))
            .when(record_width(text) != F.lit(width), F.lit(WRONG_WIDTH)))


def split_record(value) -> Column:
    """ARRAY<STRING> of the fields of a well-formed record.

    Quotes are removed from quoted fields (two quotes become one); unquoted
    fields are kept exactly; an empty field becomes NULL.
    """
    tokens = F.regexp_extract_all(F.concat(F.lit(","), _text(value)), F.lit(FIELD_TOKEN), 1)

    def unquote(t):
        inner = F.replace(F.substring(t, F.lit(2), F.length(t) - F.lit(2)), F.lit('""'), F.lit('"'))
        return (F.when(t == F.lit(""), F.lit(None).cast("string"))
                .when(F.startswith(t, F.lit('"')), inner)
                .otherwise(t))

    return F.transform(tokens, unquote)


def record_columns(fields: Column, names=SOURCE_COLUMNS) -> list:
    """Columns named `names` taken by position from an array of fields."""
    return [F.get(fields, i).alias(n) for i, n in enumerate(names)]
