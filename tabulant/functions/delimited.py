"""RFC 4180 parsing for delimited texts that each have their own header and separator.

Spark's CSV parser needs one schema for all rows, so these texts are split with regexes. A quote
is special only at the start of a field, and backslashes are literal. Quantifiers are possessive,
so matching takes linear time and constant stack space on fields of any length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

TAB, COMMA = "\t", ","
BYTE_ORDER_MARK = "\ufeff"

_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
# Matches one well-formed field of a comma-separated record.
FIELD_PATTERN = f'[^,"]*+|"{_QUOTED_CONTENT_PATTERN}"'


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte-order mark (BOM) from ``text``."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def header_has_tab(text: Column) -> Column:
    """Check whether the first non-empty line contains a tab."""
    return text.rlike(rf"\A{BYTE_ORDER_MARK}?+(?:\r?\n)*+[^\t\n]*+\t")


def apply_with_separator(
    is_tab: Column, func: Callable[[Column, str], Column], text: Column
) -> Column:
    """Apply ``func`` with each row's separator, keeping regexes constant so they compile once."""
    return when(is_tab, func(text, TAB)).otherwise(func(text, COMMA))


def records(text: Column, separator: str) -> Column:
    """Split ``text`` into records, dropping line terminators and empty lines.

    After an unclosed quote, the remaining text becomes part of the last record, which
    ``has_open_quote`` can detect.
    """
    unquoted = rf"[^{separator}\r\n]*+(?:\r(?!\n)[^{separator}\r\n]*+)*+"
    field = f'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+{unquoted}'
    record = rf"\G(?:\r?\n)*+(?!\z)({field}(?:{separator}{field})*+)"
    lines = array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")
    return when(text.contains('"'), regexp_extract_all(text, lit(record))).otherwise(
        lines
    )


def chunks(text: Column, separator: str, num_records: int) -> Column:
    """Split ``text`` into a header chunk followed by chunks of up to ``num_records`` records.

    A leading BOM is dropped. An unclosed quote extends its chunk to the end of the text.
    """
    quoted = rf'(?:(?<![^{separator}\n])|(?<=\A{BYTE_ORDER_MARK}))"{_QUOTED_CONTENT_PATTERN}"?+'
    record = rf'(?:\r?\n)*+(?:[^"\n]++|{quoted}|")++\n?+'
    chunk = rf"(?<=\A{BYTE_ORDER_MARK}?){record}|(?:{record}){{1,{num_records}}}+"
    return regexp_extract_all(text, lit(rf"\G(?:\A{BYTE_ORDER_MARK})?+({chunk})"))


def has_open_quote(record: Column, separator: str) -> Column:
    """Check whether ``record`` ends inside a quoted field."""
    complete_field = f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^{separator}]*+{separator}'
    return record.rlike(rf'\A(?:{complete_field})*+"{_QUOTED_CONTENT_PATTERN}\z')


def fields(record: Column, separator: str) -> Column:
    """Split a record into its unquoted field values."""
    unquoted = transform(_raw_fields(record, separator), _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, separator))


def field_count(record: Column, separator: str) -> Column:
    """Count the fields in a record."""
    num_separators = octet_length(record) - octet_length(
        replace(record, lit(separator))
    )
    return when(record.contains('"'), size(_raw_fields(record, separator))).otherwise(
        num_separators + 1
    )


def _raw_fields(record: Column, separator: str) -> Column:
    field = f'{separator}((?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^{separator}]*+)'
    return regexp_extract_all(concat(lit(separator), record), lit(field))


def _unquote(field: Column) -> Column:
    """Unquote and unescape a field, preserving any text after the closing quote."""
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'
    content = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(content, regexp_extract(field, pattern, 2))
    return when(field.startswith('"'), unquoted).otherwise(field)
