"""Stop a job at a chosen point, as a lost machine would."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from ridelens.locations import Location
from ridelens.sources import safe_folder


class Stopped(Exception):
    pass


@contextmanager
def stop_before_move(count: int, target_part: str = "") -> Iterator[None]:
    """Let ``count`` renames to a path that holds ``target_part`` happen, and raise ``Stopped`` at the next."""
    real_move, done = Location.move_to, []

    def move(source: Location, target: Location) -> None:
        if target_part in str(target):
            if len(done) >= count:
                raise Stopped
            done.append(target)
        real_move(source, target)

    with mock.patch.object(Location, "move_to", move):
        yield


@contextmanager
def another_run() -> Iterator[None]:
    """Inside the block, jobs know nothing of what was written outside it, and the other way round."""
    with mock.patch.multiple(
        safe_folder, _own_files=set(), _own_folders={}, _open_changes=[]
    ):
        yield
