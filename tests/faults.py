"""Fault injection for simulating a job crash at a specific write."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from orderlake.schemas import TableSpec
from orderlake.sources.table import Table


@contextmanager
def stopped_at(
    spec: TableSpec, *, write: int = 1, after_it: bool = False
) -> Iterator[None]:
    """Fail the enclosed job just before its n-th write to a table, or after it if ``after_it``."""
    original_overwrite = Table._overwrite
    write_counter = count(1)

    def overwrite_with_fault(table: Table, *args) -> None:
        should_fail = table.spec.name == spec.name and next(write_counter) == write
        if after_it or not should_fail:
            original_overwrite(table, *args)
        if should_fail:
            raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(Table, "_overwrite", overwrite_with_fault)
        yield
