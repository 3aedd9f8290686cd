"""Audit trail: every job writes one ledger record per requested day, regardless of outcome."""

import logging
import time
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from types import TracebackType
from typing import Any, Self
from uuid import uuid4

from daybook.frames import create_small_df
from daybook.schemas import FAILED, LEDGER_SCHEMA, SKIPPED
from daybook.sources.append_log import AppendLog
from daybook.sources.days import DaySource, parse_days

type Days = Iterable[date | str]
type Records = dict[date, dict[str, Any]]

log = logging.getLogger(__name__)


class MissingInputError(FileNotFoundError):
    """Raised when some requested days have no input, after all other days have been processed."""

    def __init__(self, job: str, days: Collection[date]) -> None:
        self.days = sorted(days)
        super().__init__(f"{job} has no input for {', '.join(map(str, self.days))}")


@dataclass(frozen=True)
class RunContext:
    """Identifies the audit records that belong to one run.

    ``not_before`` is a lower bound on their timestamps, so they sort after an earlier record
    despite clock skew between machines.
    """

    id: str = field(default_factory=lambda: uuid4().hex)
    not_before: datetime = datetime.min.replace(tzinfo=UTC)


class JobAudit:
    """Context manager that collects a job's per-day outcomes and appends them to the ledger on exit.

    If the block raises, every day still ``open`` is recorded as failed and the error propagates.
    The duration of each pass is split evenly across its days, so ``elapsed_seconds`` sums to the
    job's total runtime.
    """

    def __init__(
        self,
        ledger: AppendLog,
        job: str,
        days: Days,
        force: bool | Days,
        *,
        source: DaySource,
        targets: Sequence[DaySource],
        run: RunContext | None = None,
    ) -> None:
        self.run = run or RunContext()
        self.open = parse_days(days)
        if isinstance(force, bool):
            force = self.open if force else ()
        self.forced = parse_days(force)
        self.records: Records = {}
        self._ledger = ledger
        self._job = job
        self._source = source
        self._targets = targets
        self._missing: set[date] = set()
        self._pass_started = time.monotonic()
        self._in_pass: list[date] = []

    @property
    def unforced(self) -> set[date]:
        """The open days that may be skipped."""
        return self.open - self.forced

    def close(self, day: date, status: str, **details: Any) -> None:
        """Record a day's final status; ``details`` are additional ledger columns."""
        self.open = self.open - {day}
        self.records[day] = {
            "run_id": self.run.id,
            "dt": day,
            "job": self._job,
            "status": status,
            "forced": day in self.forced,
            "elapsed_seconds": None,
            "input_path": self._source.day_path(day),
            "output_path": ",".join(target.day_path(day) for target in self._targets),
        } | details
        if status != SKIPPED:
            self._in_pass.append(day)
        log_details = " ".join(
            f"{name}={value}" for name, value in details.items() if name != "dt"
        )
        log.info("%s %s %s %s", self._job, day, status, log_details)

    def end_pass(self) -> None:
        """Split the time since the previous pass evenly across the days processed in this one."""
        if not (days := self._in_pass):
            return
        now = time.monotonic()
        seconds, self._pass_started, self._in_pass = now - self._pass_started, now, []
        for day in days:
            self.records[day].update(
                elapsed_seconds=seconds / len(days),
                pass_seconds=seconds,
                pass_days=len(days),
            )

    def fail(self, days: Collection[date], error: BaseException) -> None:
        """Mark ``days`` as failed with the given error."""
        for day in sorted(days):
            self.close(day, FAILED, error=f"{type(error).__name__}: {error}")

    def fail_days_without_input(self) -> None:
        """Fail days missing from the source. Other days continue; the error is raised on exit."""
        self._missing = self.open - self._source.days()
        for day in sorted(self._missing):
            self.close(
                day, FAILED, error=repr(FileNotFoundError(self._source.day_path(day)))
            )

    def skip(self, days: Collection[date], reason: str) -> None:
        """Mark ``days`` as skipped with the given reason."""
        for day in sorted(days):
            self.close(day, SKIPPED, reason=reason)

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self,
        kind: type[BaseException] | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        if error is None:
            self._append()
            if self._missing:
                raise MissingInputError(self._job, self._missing)
            return
        self.fail(self.open, error)
        try:
            self._append()
        except Exception:
            # The ledger write may fail for the same reason as the job; don't mask the job's error.
            log.exception("could not record the failure of %s", self._job)

    def _append(self) -> None:
        if not self.records:
            return
        self.end_pass()
        written_at = max(datetime.now(UTC), self.run.not_before)
        for record_id, record in enumerate(self.records.values(), start=time.time_ns()):
            record.update(record_id=record_id, written_at=written_at)
        records_df = create_small_df(
            self._ledger.spark, list(self.records.values()), LEDGER_SCHEMA
        )
        self._ledger.append(records_df.coalesce(1))
