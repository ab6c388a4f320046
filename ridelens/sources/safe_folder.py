"""Crash-safe commit protocol for replacing parts of an output folder.

Spark's partition overwrite deletes the old files before the new ones are in place. Here the new parts (files or
folders) are first staged, then recorded in a manifest, and only then swapped in by renaming. The next writer rolls
forward any pending manifest::

    <folder>/_changes/<id>/new/...      staged by Spark, then moved to <folder>/<part>
    <folder>/_changes/<id>/old/<part>   backup of the replaced part
    <folder>/_pending/<id>              the manifest, present only while the commit is in progress

A replaced part written by the current process is deleted after the commit, so a stream or a backfill keeps one copy
of its table however often it rewrites it. Other replaced parts stay under ``old``: the library never deletes data it
did not create. This requires a file system with atomic renames, and a single writer per folder at a time.
"""

import json
import posixpath
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from itertools import compress

from ridelens.locations import Location, ManagedFolder, parallel_map

CHANGES_FOLDER = "_changes"
# Matches relative paths inside a change folder, which never holds live data.
SUPERSEDED_PATH_PATTERN = f"(^|/){CHANGES_FOLDER}/[0-9T]+-[0-9a-f]{{32}}/"

# Output owned by this process: individual files, and fingerprints of folders whose entire content it wrote.
_own_files: set[str] = set()
_own_folders: dict[str, tuple] = {}
# Changes that this process started and has not yet cleaned up.
_open_changes: list["Change"] = []


class IncompleteWriteError(RuntimeError):
    """Raised when a folder is read while a commit to it is incomplete."""


class Change:
    """A transaction on a folder. Write the new parts under ``staged``, then ``commit`` them."""

    def __init__(self, root: Location) -> None:
        self.root = root
        self._own = ManagedFolder(
            root / CHANGES_FOLDER, prefix=f"{datetime.now(UTC):%Y%m%dT%H%M%S}"
        )
        self.folder = self._own.location
        self.staged = self.folder / "new"
        # Maps each replaced part to whether this process wrote it.
        self._replaced: dict[str, bool] = {}
        _open_changes.append(self)

    def commit(self, parts: Iterable[str]) -> None:
        """Replace the folders at the given relative paths. A folder with no staged replacement is just removed."""
        parts = list(parts)
        staged = _filter_existing(self.staged, parts)
        self._note(parts, {part: part for part in staged})
        self._complete(staged)

    def commit_files(
        self, files: Mapping[str, str], replaced: Iterable[str] = ()
    ) -> None:
        """Remove the ``replaced`` parts and add ``files``, a mapping of destination path to staged path."""
        replaced, folders = list(replaced), sorted(set(map(posixpath.dirname, files)))
        owned_mask = parallel_map(
            lambda folder: folder in replaced or self._is_own(folder), folders
        )
        self._note(replaced, files)
        _own_files.update(f"{self.root}/{file}" for file in files)
        self._complete(list(compress(folders, owned_mask)))

    def clear(self) -> None:
        """Delete the change's remaining files, except backups of parts that this process did not write."""
        if all(self._replaced.values()):
            self._own.discard()
        else:
            owned_backups = (
                f"old/{part}" for part, is_owned in self._replaced.items() if is_owned
            )
            parallel_map(self._own.discard, ["new", *owned_backups])
        _open_changes.remove(self)

    def _note(self, replaced: list[str], added: Mapping[str, str]) -> None:
        """Write the manifest. This is the commit point: once it is in place, the change will be applied."""
        replaced = _filter_existing(self.root, replaced)
        self._replaced = dict(zip(replaced, parallel_map(self._is_own, replaced)))
        if replaced or added:
            (self.folder / "parts.json").write_text(
                json.dumps({"replaced": replaced, "added": dict(added)}, indent=1)
            )
            (self.folder / "parts.json").move_to(
                self.root / f"_pending/{self._own.name}"
            )
        removed = {f"{self.root}/{part}" for part in replaced}
        _own_files.difference_update(
            removed,
            [file for file in _own_files.copy() if posixpath.dirname(file) in removed],
        )
        for path in removed:
            _own_folders.pop(path, None)

    def _is_own(self, part: str) -> bool:
        """Return whether a part contains only data written by this process."""
        location = self.root / part
        if str(location) in _own_files or not location.exists():
            return True
        return (
            str(location) in _own_folders
            and _own_folders[str(location)] == location.stamp()
        )

    def _complete(self, owned_folders: list[str]) -> None:
        recover(self.root)
        locations = [self.root / folder for folder in owned_folders]
        _own_folders.update(
            zip(map(str, locations), parallel_map(Location.stamp, locations))
        )
        self.clear()


def begin_change(root: Location) -> Change:
    """Recover any interrupted commits, then start a new change."""
    recover(root)
    return Change(root)


def recover(root: Location) -> None:
    """Roll forward pending commits, such as an interrupted job's. Writers call this before reading the folder."""
    for change_id in (root / "_pending").entries():
        _roll_forward(root, change_id)


def clean_up_failed_changes(root: Location) -> list[Location]:
    """Clean up this process's failed changes and return all remaining change folders.

    These hold no live data and are not needed for recovery, so they are safe to delete manually.
    """
    recover(root)
    for change in [change for change in _open_changes if str(change.root) == str(root)]:
        change.clear()
    return [
        root / f"{CHANGES_FOLDER}/{name}" for name in (root / CHANGES_FOLDER).entries()
    ]


def require_complete(root: Location) -> None:
    """Raise ``IncompleteWriteError`` if a commit is pending. Readers call this and never attempt recovery."""
    if (root / "_pending").entries():
        raise IncompleteWriteError(
            f"a change to {root} is unfinished; wait for the job that writes it, or run it again"
        )


def _filter_existing(folder: Location, parts: list[str]) -> list[str]:
    return list(
        compress(parts, parallel_map(lambda part: (folder / part).exists(), parts))
    )


def _roll_forward(root: Location, change_id: str) -> None:
    """Apply a committed change's remaining moves: back up all replaced parts, then promote the staged ones."""
    folder = root / f"{CHANGES_FOLDER}/{change_id}"
    manifest_file = root / f"_pending/{change_id}"
    manifest = json.loads(manifest_file.read_text())

    def move_to_backup(part: str) -> None:
        if not (folder / f"old/{part}").exists():
            (root / part).move_to(folder / f"old/{part}")

    def promote_staged(part: str) -> None:
        if (staged := folder / f"new/{manifest['added'][part]}").exists():
            staged.move_to(root / part)

    parallel_map(move_to_backup, manifest["replaced"])
    parallel_map(promote_staged, list(manifest["added"]))
    manifest_file.move_to(folder / "parts.json")
