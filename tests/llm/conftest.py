"""Shared fixtures for the text operator tests."""

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

import pytest

from matchledger.llm import parcels, tasks


@pytest.fixture(scope="session")
def sample(data_root: Path) -> Path:
    """Return the directory of the smallest dataset."""
    return data_root / "sf0.001"


@pytest.fixture
def relays(monkeypatch) -> None:
    """Lower the fan-out so that payloads for more than two shards are routed through relays."""
    monkeypatch.setattr(parcels, "FAN_OUT", 2)


@pytest.fixture
def no_broadcasts(monkeypatch, settings) -> None:
    """Treat every lookup table as too large to broadcast."""
    monkeypatch.setattr(tasks, "BROADCAST_ROWS", -1)
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture
def shuffled_bytes(spark) -> Callable[[], int]:
    """Return a function that reports the total size of this test's shuffle files still on disk."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    baseline = get_shuffle_file_sizes()
    return lambda: sum(
        size for file, size in get_shuffle_file_sizes().items() if file not in baseline
    )
