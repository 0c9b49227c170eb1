"""Marker files that checkpoint job progress, so a job can resume where its last run stopped."""

from tallygate.runtime.folders import Folder

_FINISHED_MARKER = "finished"


class JobRun:
    """A job run that resumes the latest run if it is unfinished, or otherwise starts a new one.

    ``token`` is stable across all attempts of a run, which makes its appends idempotent.
    """

    def __init__(self, log_folder: Folder, job: str):
        runs_folder = log_folder / job
        last_run_number = max(map(int, runs_folder.data_names()), default=0)
        is_resumed = (
            last_run_number > 0
            and not (runs_folder / str(last_run_number) / _FINISHED_MARKER).exists()
        )
        run_number = last_run_number if is_resumed else last_run_number + 1
        self.token = f"{job}-{run_number}"
        self._folder = runs_folder / str(run_number)
        self._folder.create()

    def is_done(self, task: str) -> bool:
        return (self._folder / task).exists()

    def mark_done(self, task: str) -> None:
        self._folder.write_text(task, "")

    def finish(self) -> None:
        self.mark_done(_FINISHED_MARKER)


class HighWaterMark:
    """The highest number allocated so far, persisted as the name of the only file in a folder."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def read(self) -> int | None:
        return max(map(int, self._folder.data_names()), default=None)

    def raise_to(self, value: int) -> None:
        current = self.read()
        if current is None:
            self._folder.write_text(str(value), "")
        elif value > current:
            self._folder.move(str(current), self._folder, str(value))
