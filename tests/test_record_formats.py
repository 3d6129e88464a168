"""Check the record parsers against pure-Python reference parsers on randomly generated lines."""

import math
import random
from functools import partial

import pytest

from tallymeans.sources import records
from tests.helpers import assert_same_rows

FUZZ_FRAGMENTS = [
    *"0123456789" * 2,
    *"+-.eE d\t",
    "NaN",
    "Infinity",
    "e999",
    "\N{NEXT LINE}",
]


def generate_random_lines(separator: str) -> list[str]:
    rng = random.Random(3)

    def generate_field() -> str:
        return "".join(
            rng.choices(FUZZ_FRAGMENTS, k=rng.choice([0, 1, 1, 1, 2, 2, 3, 5]))
        )

    return [
        separator.join(generate_field() for _ in range(rng.randint(2, 4)))
        for _ in range(20_000)
    ]


def split(line: str, separator: str) -> list[str]:
    return line.rstrip(separator).split(separator)


def number(text: str) -> float | None:
    if not set(text.strip(" ")) <= set("0123456789+-.eE"):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def plain_review(line: str) -> tuple:
    product, user, rating, timestamp, *_ = [*split(line, ","), None, None, None]
    if rating is None:
        return "too_few_fields", None, None, None, None
    parsed_rating = math.nan if rating.strip(" ") == "NaN" else number(rating)
    if parsed_rating is None:
        return "bad_rating", None, None, None, None
    return (
        "ok",
        product,
        user,
        parsed_rating,
        int(timestamp) if timestamp and timestamp.isdigit() else None,
    )


def plain_labeled_point(line: str) -> tuple:
    *coordinates, label = split(line, ",")
    features = [number(text) for text in coordinates]
    if len(features) != 2:
        return "bad_width", None, None
    if None in features:
        return "bad_number", None, None
    digits = label[1:] if label[0] in "+-" else label
    if not (digits.isdigit() and 0 <= int(label) < 6):
        return "bad_label", None, None
    return "ok", features, int(label)


def plain_point(line: str) -> tuple:
    features = [number(text) for text in split(line, " ")[:-1]]
    if len(features) != 2:
        return "bad_width", None
    return ("bad_number", None) if None in features else ("ok", features)


@pytest.mark.parametrize(
    ("parse", "plain", "separator"),
    [
        (records.parse_reviews, plain_review, ","),
        (partial(records.parse_labeled_points, width=2, k=6), plain_labeled_point, ","),
        (partial(records.parse_points, width=2), plain_point, " "),
    ],
    ids=["reviews", "labelled points", "points"],
)
def test_parser_matches_reference_implementation(table, parse, plain, separator):
    lines = generate_random_lines(separator)
    expected = [(line, *plain(line)) for line in lines]
    assert sum(row[1] == "ok" for row in expected) > 100
    assert_same_rows(parse(table(zip(lines), "line string")).collect(), expected)
