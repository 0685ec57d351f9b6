"""Tests that tasks write files atomically."""

import pytest

from flowlens.sources.task_files import new_file


def test_failed_write_leaves_no_partial_file_and_retry_is_idempotent(tmp_path):
    for _ in range(2):
        with new_file(tmp_path.as_uri(), "part") as stream:
            stream.write(b"whole")
        with pytest.raises(RuntimeError, match="stopped"), new_file(
            tmp_path.as_uri(), "part"
        ) as stream:
            stream.write(b"half")
            raise RuntimeError("stopped")
        assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
            "part": b"whole"
        }
