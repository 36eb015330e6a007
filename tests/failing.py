"""Fault injection helpers for crash recovery tests."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from roamlake.sources import publishing


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def crashing_overwrite(only_path: str | None = None) -> Iterator[None]:
    """Patch overwrites to replace the existing data with one row, then raise ``SimulatedCrash``."""
    original_overwrite = publishing._overwrite

    def overwrite_and_crash(df, path, *args):
        if only_path not in (None, path):
            return original_overwrite(df, path, *args)
        original_overwrite(df.limit(1), path, *args)
        raise SimulatedCrash(path)

    with mock.patch.object(publishing, "_overwrite", overwrite_and_crash):
        yield
