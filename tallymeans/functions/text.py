"""Helpers for splitting text into lines, fields and words."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(column: str, separator: str, limit: int = -1) -> Column:
    """Split a column of lines on a space or a comma and drop the trailing empty fields.

    Leading and inner empty fields are kept, and quoting is not supported. An empty line has one
    empty field; a line containing only separators has none. With a ``limit``, the last field
    holds the rest of the line.
    """
    if separator == " ":
        trimmed = F.rtrim(column)
    else:
        trimmed = F.expr(f"trim(TRAILING '{separator}' FROM `{column}`)")
    only_separators = F.col(column).startswith(separator) & (trimmed == "")
    return F.when(only_separators, F.array()).otherwise(
        F.split(trimmed, separator, limit)
    )


def words(column: str) -> Column:
    """Split a line into words on single spaces, preserving case and punctuation."""
    return split_fields(column, " ")


def split_lines(column: str) -> Column:
    """Split text into lines on LF, CRLF or a lone CR.

    A trailing line ending does not add an empty line, and null or empty text has no lines.
    """
    normalized = F.replace(
        F.replace(column, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    lines = F.split(F.coalesce(normalized, F.lit("")), "\n")
    return F.slice(
        lines, 1, F.size(lines) - (F.element_at(lines, -1) == "").cast("int")
    )


def utf16_length(word: Column) -> Column:
    """Return the length in UTF-16 code units; a character above U+FFFF counts as 2."""
    return F.shiftright(F.octet_length(F.encode(word, "UTF-16BE")), 1)
