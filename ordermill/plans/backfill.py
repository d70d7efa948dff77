"""Resumable backfill over a range of batch dates."""

from collections.abc import Callable, Sequence
from functools import partial

from ordermill.operators.frames import collect_batch_dates
from ordermill.plans.batch import land_raw, refine
from ordermill.sources.inputs import Inputs
from ordermill.sources.lake import Lake
from ordermill.sources.storage import Journal
from ordermill.sources.tables import Table


class BackfillStopped(RuntimeError):
    """Raised when a backfill is stopped on request. Rerun it to load the remaining batches."""


def get_completed_batches(lake: Lake) -> dict[str, int]:
    """Map each fully backfilled batch date to the number of the run that completed it."""
    return {
        date: entry["run"]
        for entry in _progress_journal(lake).records()
        for date in entry["completed"]
    }


def backfill(
    lake: Lake,
    inputs: Inputs,
    first: str | None = None,
    last: str | None = None,
    batches_per_step: int = 16,
    should_stop: Callable[[Sequence[str], Table], bool] = lambda dates, table: False,
) -> list[str]:
    """Load the pending order batches from `first` to `last` inclusive and return their dates.

    Batches are written in steps, oldest first. Batches in a step share Spark jobs and are
    checkpointed in the lake once all their layers are written, so a crash loses at most one step.
    `should_stop` is checked before each layer after Raw, for example to enforce a maintenance
    window. Nothing is written if no batches are pending.
    """
    lake.require_root()
    completed_batches = get_completed_batches(lake)
    pending_dates = [
        date
        for date in collect_batch_dates(inputs.orders)
        if (first or date) <= date <= (last or date) and date not in completed_batches
    ]
    if not pending_dates:
        return []

    def raise_if_stop_requested(dates: Sequence[str], table: Table) -> None:
        if should_stop(dates, table):
            raise BackfillStopped(f"stopped before {table.name} of {', '.join(dates)}")

    journal = _progress_journal(lake)
    run_number = (journal.last() or {"run": 0})["run"] + 1
    journal.append({"run": run_number, "completed": []})
    for start in range(0, len(pending_dates), batches_per_step):
        dates = pending_dates[start : start + batches_per_step]
        land_raw(lake, inputs, dates)
        refine(lake, dates, before_write=partial(raise_if_stop_requested, dates))
        journal.append({"run": run_number, "completed": dates})
    return pending_dates


def _progress_journal(lake: Lake) -> Journal:
    return Journal(lake.root / "_journals/backfill")
