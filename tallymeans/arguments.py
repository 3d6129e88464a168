"""Argument validation, so that a job fails before it reads any data."""

from numbers import Integral


def require_positive(**values: int) -> None:
    """Raise ``ValueError`` unless every named value is an integer of at least 1."""
    _require_min_value(1, values)


def require_non_negative(**values: int) -> None:
    """Raise ``ValueError`` unless every named value is an integer of at least 0."""
    _require_min_value(0, values)


def _require_min_value(minimum: int, values: dict[str, int]) -> None:
    for name, value in values.items():
        if (
            isinstance(value, bool)
            or not isinstance(value, Integral)
            or value < minimum
        ):
            raise ValueError(
                f"{name} must be an integer of at least {minimum}, got {value!r}"
            )
