"""Helpers for formatting results as labeled lines of text."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def render(template: str) -> Column:
    """Build a string column that fills ``{column}`` placeholders with each row's values.

    Doubles use a decimal point regardless of locale and round-trip exactly.
    """
    parts = []
    for literal_text, column, _, _ in string.Formatter().parse(template):
        parts.append(F.lit(literal_text))
        if column:
            parts.append(F.coalesce(F.col(column).cast("string"), F.lit("null")))
    return F.concat(*parts)


def format_report_lines(df: DataFrame, *templates: str) -> DataFrame:
    """Render one ``line`` per row and template, ordered by row and then by template."""
    return df.select(F.explode(F.array(*map(render, templates))).alias("line"))
