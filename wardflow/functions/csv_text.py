"""Parse a CSV file stored as a single string into records and fields.

Spark's CSV reader cannot detect truncated files and rewrites line breaks inside quotes, so input
files are parsed with regular expressions instead. The dialect: fields are separated by commas,
records end in LF or CRLF, and a field that starts with a double quote may contain commas, line
breaks and doubled quotes. Backslashes and all other quotes are literal characters.

All quantifiers are possessive, so matching takes linear time and constant stack on any input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!")){_UNQUOTED_TEXT}'
# Match any empty lines, then one record and its line terminator. An unterminated quote matches
# only the second alternative, which consumes the rest of the file and captures nothing.
_RECORD = rf"(?s)\G(?:\A\uFEFF)?+(?:\r?\n)*+(?!\z)(?:({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)|.++)"
_QUOTED_FIELD = rf'\A"({_INSIDE_QUOTES})"'


def split_records(csv_text: Column | str) -> Column:
    """Split CSV text into records, each an array of raw fields.

    A leading byte-order mark and empty lines are skipped. If a quote is unterminated, the last
    element is null.
    """
    return F.transform(
        F.regexp_extract_all(csv_text, F.lit(_RECORD), 1),
        lambda record: F.when(
            record != "",
            F.regexp_extract_all(
                F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
            ),
        ),
    )


def leaves_quote_open(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether a line ends inside a quoted field, given whether it starts inside one."""
    normalized_line = F.concat(F.lit('"'), line) if starts_in_quotes else line
    return ~normalized_line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def field_value(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    after_closing_quote = F.regexp_replace(field, _QUOTED_FIELD, "")
    return F.when(
        field.startswith('"'), F.concat(unescaped, after_closing_quote)
    ).otherwise(field)
