"""Fault injection helpers for simulating a job crash at a chosen point."""

from __future__ import annotations

from contextlib import AbstractContextManager
from unittest import mock


class InjectedFailure(Exception):
    """Raised to simulate a job failure."""


def inject_failure(target: object, method: str) -> AbstractContextManager:
    """Return a context manager that patches `target.method` to raise `InjectedFailure`."""
    return mock.patch.object(
        target, method, side_effect=InjectedFailure("stopped on purpose")
    )
