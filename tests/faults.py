"""Helpers for injecting faults and checking which files a job reads or modifies."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path


class Crash(Exception):
    """A failure injected by a test."""


def crash(*_arguments) -> None:
    raise Crash


def read_data_files(directory: Path) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in directory.rglob("[!._]*") if path.is_file()
    }


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files so that a job fails if it reads one, and assert that none is overwritten."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(b"?" * len(content))
    yield
    for path, content in original_contents.items():
        assert path.read_bytes() == b"?" * len(content)
        path.write_bytes(content)


def simulate_crash_before_commit(root: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing and committing a micro-batch."""
    commit_dirs = list(root.glob("**/checkpoints/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(path.name) for path in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
