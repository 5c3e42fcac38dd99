"""Helpers for injecting faults and detecting file changes."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from footfall.sources import storage


@contextmanager
def stopped_at(table, after_commit: bool = False):
    """Inject a failure just before or after the first commit to ``table`` and assert that the block raises."""
    original_create_text = storage.create_text

    def failing_create_text(spark, folder, name, text):
        is_target = folder.startswith(f"{table.location}/")
        if after_commit or not is_target:
            original_create_text(spark, folder, name, text)
        if is_target:
            raise OSError("made-up outage")

    with patch.object(storage, "create_text", failing_create_text):
        with pytest.raises(Exception, match="made-up outage"):
            yield


@contextmanager
def unreadable(table, partitions):
    """Temporarily corrupt the files in ``partitions`` so that the block fails if it reads any of them."""
    parts = table.snapshot().only(partitions).parts
    part_dirs = [Path(table.location, "data", part) for part in parts]
    original_contents = {
        path: path.read_bytes()
        for part_dir in part_dirs
        for path in part_dir.glob("part-*")
    }
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)


def list_files_with_mtimes(directory, pattern: str = "*") -> set[tuple[Path, int]]:
    """Return the path and modification time of each matching file under ``directory``, recursively."""
    paths = Path(directory).rglob(pattern)
    return {(path, path.stat().st_mtime_ns) for path in paths if path.is_file()}
