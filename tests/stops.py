"""Fault injection for failing a job between writing and publishing its output."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from cohortkeep.sources.storage import StoragePath


@contextmanager
def stopped_before_publishing(output_dir: str) -> Iterator[None]:
    """Inject a failure after files are written but before they are published, and assert it is raised."""
    original_create = StoragePath.create_with_text

    def fail_on_publish(path: StoragePath, text: str) -> None:
        if str(path).startswith(f"{output_dir}/_published/"):
            raise OSError("stopped by the test")
        original_create(path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoragePath, "create_with_text", fail_on_publish)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
