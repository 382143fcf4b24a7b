"""Shared argument validation helpers."""

from collections.abc import Iterable
from numbers import Integral


def require_positive_int(name: str, value: object) -> None:
    if isinstance(value, bool) or not isinstance(value, Integral) or value <= 0:
        raise ValueError(f"{name} must be a positive integer, got {value!r}")


def require_choice(name: str, value: object, choices: Iterable[str]) -> None:
    allowed = tuple(choices)
    if value not in allowed:
        raise ValueError(f"{name} must be one of {', '.join(allowed)}; got {value!r}")


def require_columns(
    available: Iterable[str], required: Iterable[str], caller_name: str
) -> None:
    missing = sorted(set(required) - set(available))
    if missing:
        raise KeyError(
            f"{caller_name} reads columns that don't exist: {', '.join(missing)}"
        )
