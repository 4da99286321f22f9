"""A commit log with one directory and JSON entry per version. Only one writer wins each version."""

import json
import uuid
from collections import deque
from collections.abc import Callable

from meterflow.sources.folders import Folder

# Commits are grouped into subdirectories so that finding the latest avoids a full listing.
PAGES_PER_GROUP = 1000

_ENTRY = "_entry.json"


class Journal:
    """A commit log versioned from 1. ``keep`` limits how many of its own commits it retains."""

    def __init__(self, folder: Folder, keep: int | None = None):
        self._folder, self._keep = folder, keep
        self._own: deque[Folder] = deque()

    def last(self) -> tuple[int, dict]:
        """Return the latest version and its entry, or ``(0, {})`` if the log is empty."""
        latest_group = self._folder.last("[0-9]*")
        for group in range(int(latest_group or -1), -1, -1):
            if name := self._group(group).last("[0-9]*"):
                return (
                    int(name),
                    json.loads(self._page(int(name)).read_file(_ENTRY))["entry"],
                )
        return 0, {}

    def append(self, version: int, write_fn: Callable[[str], dict]) -> bool:
        """Try to commit a version. Return False if another writer committed it first.

        ``write_fn`` receives a path where it may write data files, and returns the log entry.
        """
        commit_dir = self._page(version)
        writer_id = uuid.uuid4().hex

        def write_commit(path: str) -> None:
            content = json.dumps({"writer": writer_id, "entry": write_fn(path)})
            Folder(commit_dir.spark, path).write_file(_ENTRY, content.encode())

        try:
            commit_dir.publish(write_commit)
        except FileExistsError:
            return False
        # A rename that loses the race silently lands inside the winner's commit directory.
        if json.loads(commit_dir.read_file(_ENTRY))["writer"] != writer_id:
            return False
        if self._keep:
            self._own.append(commit_dir)
            if len(self._own) > self._keep:
                self._own.popleft().discard()
        return True

    def _group(self, group: int) -> Folder:
        return self._folder / f"{group:07d}"

    def _page(self, version: int) -> Folder:
        return self._group(version // PAGES_PER_GROUP) / f"{version:010d}"
