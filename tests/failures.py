"""Fault injection for simulating a job crash at a specific point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from quotemill.sources.table import Table, TableVersion


@contextmanager
def dying_before_publishing(table_name: str) -> Iterator[None]:
    """Inject and expect a failure between writing a table's files and publishing its version."""
    original_publish = Table._publish

    def publish_or_fail(table: Table, version: TableVersion) -> None:
        if table.path.endswith(f"/{table_name}"):
            raise OSError("the job died")
        original_publish(table, version)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="the job died"
    ):
        patch.setattr(Table, "_publish", publish_or_fail)
        yield
