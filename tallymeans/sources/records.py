"""The three raw record formats: reviews, labelled points and unlabelled points.

Each function takes a table with a ``line`` column and adds typed columns and a ``status``, which
is ``'ok'`` or the reason for refusing the line. Typed columns are null unless the status is ok.
No format has a header or quoting. A point's ``point_id`` is the ``line_id`` of its line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymeans.arguments import require_positive
from tallymeans.functions.numbers import (
    DECIMAL_PATTERN,
    PADDED_DECIMAL_PATTERN,
    is_finite,
    matches_fully,
)
from tallymeans.functions.rows import filter_without_pushdown
from tallymeans.functions.text import split_fields
from tallymeans.functions.vectors import all_finite

OK = "ok"


def parse_reviews(lines: DataFrame) -> DataFrame:
    """Parse ``product,user,rating[,time]`` into ``product_id, user_id, rating, review_time``.

    IDs are kept verbatim and may be empty. A rating is a finite decimal or ``NaN``, optionally
    padded with spaces. The time is in Unix seconds; it is null unless it has 1 to 10 digits, and
    never causes a rejection. Rejection reasons: ``too_few_fields`` and ``bad_rating``.
    """
    product_id, user_id, rating_text, time_text = (
        F.get("_fields", i) for i in range(4)
    )
    rating = F.col("_rating")
    fields_df = lines.withColumn(
        "_fields", split_fields("line", ",", limit=5)
    ).withColumn(
        "_rating",
        F.when(
            matches_fully(rating_text, rf" *+(?:NaN|{DECIMAL_PATTERN}) *+"),
            rating_text.try_cast("double"),
        ),
    )
    return _apply_validation_checks(
        fields_df,
        keep=lines.columns,
        checks={
            "too_few_fields": F.size("_fields") >= 3,
            "bad_rating": is_finite(rating) | F.isnan(rating),
        },
        values={
            "product_id": product_id,
            "user_id": user_id,
            "rating": rating,
            "review_time": F.when(
                matches_fully(time_text, "[0-9]{1,10}"), time_text.try_cast("bigint")
            ),
        },
    )


def parse_labeled_points(lines: DataFrame, width: int, k: int) -> DataFrame:
    """Parse ``x1,...,xd,label`` into ``features, cluster_no``.

    Coordinates are finite decimals, optionally padded with spaces. The label is an integer in
    ``0..k-1`` with no spaces or decimal point. Rejection reasons: ``bad_width``, ``bad_number``
    and ``bad_label``.
    """
    require_positive(width=width, k=k)
    lines = lines.withColumnRenamed("line_id", "point_id")
    label_text = F.get("_fields", width)
    fields_df = _with_coordinates(lines, ",", PADDED_DECIMAL_PATTERN, width).withColumn(
        "_label",
        F.when(matches_fully(label_text, "[+-]?+[0-9]++"), label_text.try_cast("int")),
    )
    return _apply_validation_checks(
        fields_df,
        keep=lines.columns,
        checks={
            "bad_width": F.size("_fields") == width + 1,
            "bad_number": all_finite(F.col("_coordinates")),
            "bad_label": F.col("_label").between(0, k - 1),
        },
        values={"features": F.col("_coordinates"), "cluster_no": F.col("_label")},
    )


def parse_points(lines: DataFrame, width: int, drop_last: bool = True) -> DataFrame:
    """Parse ``x1 ... xd tag``, delimited by single spaces, into ``features``.

    The last token is dropped without validation. Pass ``drop_last=False`` for files that contain
    only coordinates. Rejection reasons: ``bad_width`` and ``bad_number``.
    """
    require_positive(width=width)
    lines = lines.withColumnRenamed("line_id", "point_id")
    return _apply_validation_checks(
        _with_coordinates(lines, " ", DECIMAL_PATTERN, width),
        keep=lines.columns,
        checks={
            "bad_width": F.size("_fields") == width + int(drop_last),
            "bad_number": all_finite(F.col("_coordinates")),
        },
        values={"features": F.col("_coordinates")},
    )


def format_labeled_points(points: DataFrame) -> DataFrame:
    """Serialize points in the ``parse_labeled_points`` format. Coordinates round-trip exactly."""
    values = F.col("features").cast("array<string>"), F.col("cluster_no").cast("string")
    return points.select(F.concat_ws(",", *values).alias("line"))


def infer_vector_width(lines: DataFrame, separator: str, extra_fields: int = 1) -> int:
    """Return the most common coordinate count, ignoring ``extra_fields`` trailing fields."""
    width = F.size(split_fields("line", separator)) - extra_fields
    width_counts = (
        lines.groupBy(width.alias("width")).count().filter(F.col("width") > 0)
    )
    most_common = width_counts.orderBy(F.desc("count"), "width").first()
    if most_common is None:
        raise ValueError(f"no line holds coordinates separated by {separator!r}")
    return most_common["width"]


def accepted(parsed_df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns from the rows that passed validation."""
    return filter_without_pushdown(parsed_df, F.col("status") == OK, *columns)


def _with_coordinates(
    lines: DataFrame, separator: str, number_pattern: str, width: int
) -> DataFrame:
    """Split each line into fields and cast the first ``width`` to doubles if all are numeric."""
    starts_with_numbers = F.col("line").rlike(
        rf"\A(?:{number_pattern}(?:{separator}|\z)){{{width}}}+"
    )
    return lines.withColumn("_fields", split_fields("line", separator)).withColumn(
        "_coordinates",
        F.when(
            starts_with_numbers, F.slice("_fields", 1, width).try_cast("array<double>")
        ),
    )


def _apply_validation_checks(
    df: DataFrame, keep: list[str], checks: dict[str, Column], values: dict[str, Column]
) -> DataFrame:
    """Set ``status`` to the first failed check, and populate ``values`` only for valid rows."""
    failures = [
        F.when(~check.eqNullSafe(True), reason) for reason, check in checks.items()
    ]
    is_valid = F.col("status") == OK
    return df.withColumn("status", F.coalesce(*failures, F.lit(OK))).select(
        *keep,
        "status",
        *(F.when(is_valid, value).alias(name) for name, value in values.items()),
    )
