"""Daily pipeline: build the reward tables, then deliver payouts."""

import logging
from datetime import datetime

from vouchline.config import DEFAULT_RULES, Rules
from vouchline.plans.build import run_build
from vouchline.plans.delivery import deliver_payouts
from vouchline.plans.steps import Notifier, StepResult
from vouchline.sources.inputs import Sources
from vouchline.sources.receivers import Receiver
from vouchline.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def run_daily(
    sources: Sources,
    warehouse: Warehouse,
    receiver: Receiver,
    run_at: datetime,
    rules: Rules = DEFAULT_RULES,
    *,
    max_records: int | None = None,
    notify: Notifier = logger.warning,
) -> list[StepResult]:
    """Build rewards from raw order and billing data, deliver payouts and return the build steps.

    A failed build raises before anything is sent. The run is idempotent: rerunning it on the same
    input writes no new rewards and sends nothing.
    """
    steps = run_build(sources, warehouse, run_at, rules, notify=notify)
    deliver_payouts(warehouse, receiver, run_at, max_records=max_records)
    return steps
