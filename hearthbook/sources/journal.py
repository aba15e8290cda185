"""A commit log of sequentially numbered directories, each published atomically."""

import json
import uuid
from bisect import bisect_left

from hearthbook.sources.files import Location

_METADATA_FILE = "_note.json"


class WriteConflictError(RuntimeError):
    """Another writer committed first. The failed attempt has no visible effect and is safe to retry."""


class Journal:
    """A commit log where a writer fills a draft directory, then renames it to the next version number.

    A failure before the rename leaves a draft that readers ignore. Like Spark's streaming
    checkpoints, this requires a file system with atomic renames. Spark's file sources treat
    entries as partitions, and skip drafts and metadata files as hidden.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    def newest(self) -> tuple[int, dict]:
        """Return the version and metadata of the latest entry, or ``(0, {})`` if there is none.

        Versions are contiguous, so a binary search finds it without listing the full history.
        """

        def is_unused(candidate: int) -> bool:
            return not (self.folder / _entry_name(candidate)).exists()

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )
        return version, (
            json.loads(
                (self.folder / f"{_entry_name(version)}/{_METADATA_FILE}").read_text()
            )
            if version
            else {}
        )

    def entries(self) -> list[str]:
        """Return the paths of all entries, oldest first."""
        return [
            f"{self.folder}/{_entry_name(version)}"
            for version in range(1, self.newest()[0] + 1)
        ]

    def draft(self) -> Location:
        return self.folder / f"_draft-{uuid.uuid4().hex}"

    def commit(self, draft_dir: Location, version: int, metadata: dict) -> None:
        (draft_dir / _METADATA_FILE).create(json.dumps(metadata).encode())
        if not draft_dir.rename_to_new(self.folder / _entry_name(version)):
            raise WriteConflictError(
                f"entry {version} of {self.folder} was published by another writer"
            )


def _entry_name(version: int) -> str:
    return f"entry={version:012d}"
