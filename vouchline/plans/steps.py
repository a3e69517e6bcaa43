"""Build step results and run logging."""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from operator import attrgetter

from vouchline.functions.times import as_utc
from vouchline.operators.run_log import ERROR_STATUSES, summarize_runs, evaluate_runs
from vouchline.parallel import run_concurrently
from vouchline.sources.schemas import LOGGED_STEPS, RUNS, dataframe_from_rows
from vouchline.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

Notifier = Callable[[str], None]


@dataclass(frozen=True)
class StepResult:
    """The result of building a table or running one ``check`` on its key.

    If the table was written, ``load`` names the new load. Logged builds also set its size metrics.
    """

    table: str
    status: str
    check: str | None = None
    failures: int | None = None
    message: str | None = None
    load: str | None = None
    input_bytes: int | None = None
    input_rows: int | None = None
    output_rows: int | None = None

    @property
    def name(self) -> str:
        """The step's name in the log, such as ``credits`` or ``credits.unique``."""
        return f"{self.table}.{self.check}" if self.check else self.table

    @property
    def failed(self) -> bool:
        """Whether this step fails the build."""
        return self.status in ERROR_STATUSES


class BuildFailed(RuntimeError):
    """Raised when a step fails or no steps run. ``steps`` holds the result of every step."""

    def __init__(self, steps: Sequence[StepResult]) -> None:
        error_messages = [
            f"{step.name}: {step.message}" for step in steps if step.failed
        ]
        super().__init__("\n".join(error_messages) or "The build ran no steps")
        self.steps = list(steps)


def build_succeeded(steps: Sequence[StepResult]) -> bool:
    """Return whether the build ran at least one step and none failed."""
    return bool(steps) and not any(step.failed for step in steps)


def require_success(steps: list[StepResult]) -> list[StepResult]:
    """Return ``steps`` if :func:`build_succeeded` is true, otherwise raise :class:`BuildFailed`."""
    if not build_succeeded(steps):
        raise BuildFailed(steps)
    return steps


def record_run(
    warehouse: Warehouse,
    steps: Sequence[StepResult],
    started_at: datetime,
    elapsed_seconds: float,
    notify: Notifier,
) -> None:
    """Append a build to the run log tables, log its summary and send an alert for any warnings.

    A step's billed bytes are the total size of its input tables.
    """
    spark, run_id = warehouse.spark, uuid.uuid4().hex
    run_row = (run_id, as_utc(started_at), build_succeeded(steps), elapsed_seconds)
    run_df = dataframe_from_rows(spark, RUNS, [run_row])
    get_log_fields = attrgetter(
        "name", "status", "message", "input_bytes", "input_rows", "output_rows"
    )
    step_rows = [
        (run_id, seq, *get_log_fields(step)) for seq, step in enumerate(steps, start=1)
    ]
    results_df = dataframe_from_rows(spark, LOGGED_STEPS, step_rows)
    summary, _, _ = run_concurrently(
        spark,
        lambda: summarize_runs(run_df, results_df).first(),
        lambda: warehouse.table("runs").append(run_df.coalesce(1)),
        lambda: warehouse.table("run_results").append(results_df.coalesce(1)),
    )
    logger.info("Build finished: %s", summary.asDict())
    if summary.num_warn:
        evaluation = evaluate_runs(run_df, results_df).first()
        if evaluation.alert:
            notify(evaluation.digest)
