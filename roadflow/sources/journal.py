"""Exactly-once commit protocol for Spark writes."""

from collections.abc import Callable
from uuid import uuid4

from roadflow.filesystem import FileSystem


class CommitJournal:
    """Commits a multi-folder write exactly once, even if the job is interrupted.

    Spark writes a load to a draft folder, and a single rename marks it *ready*. ``publish`` then
    moves the files to their destination. If it is interrupted, the next use of the journal retries it
    on the remaining files. Load IDs are recorded, so a replayed micro-batch is not written twice.
    """

    def __init__(
        self, fs: FileSystem, folder: str, publish: Callable[[str, str], None]
    ) -> None:
        self._files = fs
        self._folder = folder
        self._publish = publish

    def pending(self) -> dict[str, str]:
        """Map each ready but not fully published load to the folder holding its remaining files."""
        ready_root = f"{self._folder}/ready"
        return {
            load: f"{ready_root}/{load}" for load in self._files.children(ready_root)
        }

    def recover(self) -> None:
        """Finish publishing any load that an earlier run left pending."""
        for load, ready_folder in self.pending().items():
            self._finish(load)
            self._files.move(ready_folder, f"{self._folder}/done/{load}/recovered")

    def is_done(self, load: str) -> bool:
        """Recover pending loads, then return whether ``load`` has been published."""
        self.recover()
        return self._files.exists(f"{self._folder}/done/{load}")

    def apply(self, load: str, write: Callable[[str], None]) -> None:
        """Call ``write`` with a new folder and publish the result, unless ``load`` is already committed."""
        if self.is_done(load):
            return
        draft_folder = f"{self._folder}/draft-{uuid4().hex}"
        ready_folder = f"{self._folder}/ready/{load}"
        write(draft_folder)
        self._files.move(draft_folder, ready_folder)
        self._finish(load)
        self._files.remove_own(ready_folder)

    def _finish(self, load: str) -> None:
        self._publish(f"{self._folder}/ready/{load}", load)
        self._files.make_folder(f"{self._folder}/done/{load}")
