"""Helpers for injecting write failures and simulating an application restart."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from flatledger.sources import paths
from flatledger.sources.batches import AppendTable


@contextmanager
def stopped_at(table: str, batch: int | None = None, after_writing: bool = False):
    """Inject a failure when a batch of `table` is written, and assert that the enclosed job raises it.

    Targets the next batch written unless `batch` is given. The failure occurs mid-write,
    or just after the write if `after_writing` is set.
    """
    original_write = AppendTable.write

    def failing_write(self, rows, folder, finish=True):
        table_path, _, batch_id = folder.rpartition("/batch=")
        if not table_path.endswith(f"/{table}") or batch not in (None, int(batch_id)):
            return original_write(self, rows, folder, finish)
        if after_writing:
            original_write(self, rows, folder, finish)
        else:
            Path(folder).mkdir(parents=True, exist_ok=True)
            # Simulate the truncated file left by an interrupted write.
            Path(folder, "part-00000.parquet").write_bytes(b"PAR1 cut off")
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(AppendTable, "write", failing_write)
        yield


@contextmanager
def as_a_later_application():
    """Simulate a new application by temporarily resetting the set of folders the library owns."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(paths, "_own_folders", set())
        yield
