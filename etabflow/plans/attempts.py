"""Outputs written attempt by attempt, so that a later one can take over.

Each attempt writes to a folder of its own, ``attempt=<number>-<id>``. Once it
is complete, an empty file of the same name under ``_done`` records it, and
from then on readers see it. Nothing is renamed or written over, which is safe
on object stores too: whenever a run stops, readers keep what was complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from etabflow.session import HadoopFS

DONE_DIR = "_done"
ATTEMPT = "attempt"

# Attempt folders that this process made; it deletes no others.
_made_here: set[str] = set()


def new_attempt(fs: HadoopFS, path: str) -> str:
    """The folder of a new attempt, which counts as later than all others."""
    numbers = [int(name.split("=")[1].split("-")[0]) for name in _attempt_names(fs, path)]
    folder = f"{path}/{ATTEMPT}={max(numbers, default=0) + 1:08d}-{uuid.uuid4().hex[:12]}"
    _made_here.add(folder)
    return folder


def _attempt_names(fs: HadoopFS, path: str) -> list[str]:
    return sorted(name for name in fs.list_names(path) if name.startswith(f"{ATTEMPT}="))


def finish(fs: HadoopFS, path: str, folder: str) -> None:
    """Record an attempt as complete."""
    fs.touch(f"{path}/{DONE_DIR}/{folder.rsplit('=', 1)[1]}")


def finished(fs: HadoopFS, path: str) -> list[str]:
    """Folders of the complete attempts, the latest last."""
    return [f"{path}/{ATTEMPT}={name}" for name in sorted(fs.list_names(f"{path}/{DONE_DIR}"))]


def unfinished(fs: HadoopFS, path: str) -> list[str]:
    """Folders of attempts that were stopped, or are still being written."""
    complete = finished(fs, path)
    return [f"{path}/{name}" for name in _attempt_names(fs, path) if f"{path}/{name}" not in complete]


def discard(fs: HadoopFS, folders: Iterable[str]) -> list[str]:
    """Delete folders inside attempts that this process made. Returns the
    others, which readers no longer see, for their owner to delete."""
    left = []
    for folder in folders:
        if any(folder == made or folder.startswith(f"{made}/") for made in _made_here):
            fs.delete(folder)
        else:
            left.append(folder)
    return left
