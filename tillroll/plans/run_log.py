"""Track completed steps so that an interrupted run can resume."""

import logging
from collections.abc import Callable, Mapping
from threading import Lock
from typing import Any

from tillroll.storage.journal import Journal
from tillroll.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

RUNNING = "running"
SUCCEEDED = "succeeded"
BLOCKED = "blocked"


def get_run_journal(warehouse: Warehouse, plan: str) -> Journal:
    return Journal(warehouse.spark, warehouse.path("_runs", plan))


class RunLog:
    """Resumes the plan's last run if it is unfinished and has the same ``inputs``; otherwise starts a new run.

    ``inputs`` must contain everything that determines the run's results, as plain JSON values.
    """

    def __init__(self, warehouse: Warehouse, plan: str, inputs: Mapping[str, Any]):
        self._journal = get_run_journal(warehouse, plan)
        self._inputs = inputs
        self._lock = Lock()
        last_run = self._journal.latest()
        can_resume = (
            last_run is not None
            and last_run["status"] == RUNNING
            and last_run["inputs"] == inputs
        )
        self._finished = set(last_run["finished_steps"]) if can_resume else set()
        if self._finished:
            logger.info("Resuming %s after %s", plan, ", ".join(sorted(self._finished)))
        self._record(RUNNING)

    def is_finished(self, step: str) -> bool:
        return step in self._finished

    def mark_finished(self, step: str) -> None:
        with self._lock:
            self._finished.add(step)
            self._record(RUNNING)

    def step(self, name: str, action: Callable[[], object]) -> None:
        """Run a step unless it has already finished.

        ``action`` must be idempotent: it runs again if the run is interrupted before its completion is recorded.
        """
        if not self.is_finished(name):
            action()
            self.mark_finished(name)

    def close(self, status: str = SUCCEEDED) -> None:
        self._record(status)

    def _record(self, status: str) -> None:
        self._journal.append(
            {
                "status": status,
                "inputs": self._inputs,
                "finished_steps": sorted(self._finished),
            }
        )
