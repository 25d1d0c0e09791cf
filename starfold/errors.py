"""Exceptions and argument validation shared by the jobs."""

from __future__ import annotations


class IntegrityError(ValueError):
    """Raised when data violates a constraint the job enforces. No output is published."""


def require_positive_int(name: str, value: object) -> None:
    """Raise ``ValueError`` unless ``value`` is a positive integer."""
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a positive integer, not {value!r}")
