"""Test concurrent writes to one folder: exactly one succeeds and the rest leave no files behind."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from unittest.mock import Mock

import pytest

from tests.builders import process_id
from wakeledger.sources import files


def run_concurrently(func, args) -> list:
    """Call `func` on each argument concurrently; return each call's exception, or None on success."""
    with ThreadPoolExecutor(len(args)) as pool:
        return [
            future.exception() for future in [pool.submit(func, arg) for arg in args]
        ]


@pytest.mark.parametrize("disk", ["plain", "mounted", "without links"])
def test_exactly_one_concurrent_writer_creates_file(spark, tmp_path, monkeypatch, disk):
    if disk == "without links":
        monkeypatch.setattr(files.os, "link", Mock(side_effect=PermissionError))
    if is_mounted := disk == "mounted":
        mount_key = "fs.viewfs.mounttable.racing.link./shared"
        spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    folder = "viewfs://racing/shared" if is_mounted else tmp_path
    barrier = Barrier(8)

    def create_file(attempt: tuple[int, int]) -> None:
        barrier.wait()
        files.create_text_atomically(
            spark, f"{folder}/new folder/{attempt[0]}", str(attempt[1]) * 10_000
        )

    for file_id in range(25):
        errors = run_concurrently(
            create_file, [(file_id, writer_id) for writer_id in range(8)]
        )
        assert sum(isinstance(error, FileExistsError) for error in errors) == 7
        winner_id = str(errors.index(None))
        assert (
            files.read_text(spark, f"{folder}/new folder/{file_id}")
            == winner_id * 10_000
        )
    assert len(list((tmp_path / "new folder").iterdir())) == 25
