"""Configuration for reward eligibility rules and deployment targets."""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from enum import StrEnum

from pyspark.sql import Column

from vouchline.functions.emails import normalize_email
from vouchline.functions.payloads import referrer_by_position


class Lookback(StrEnum):
    """Controls when a subscription that started before a trial blocks that trial's reward.

    ``AS_WRITTEN`` blocks if the subscription ends before the trial time *plus* the lookback
    period: one cancelled years ago blocks, while one that is still open never does. This is the
    default because existing awards were computed with this rule.

    ``RECENT`` blocks if the subscription ends after the trial time *minus* the lookback period,
    which is what the reason code ``recent_subscription`` suggests.
    """

    AS_WRITTEN = "as_written"
    RECENT = "recent"


@dataclass(frozen=True)
class Rules:
    """Business rules for the referral program.

    Attributes:
        funnel_id: ID of the sales funnel whose orders are trials. Compared as a string.
        shift_hours: Hours by which order timestamps are behind UTC (fixed offset, no DST).
        lookback_months: Length of the lookback period, in calendar months.
        lookback: How the lookback period is applied.
        min_subtotal: A paid invoice qualifies if its subtotal is strictly above this.
        email_rule: Normalizes order and billing email addresses for comparison.
        referrer_rule: Extracts the referrer code from an order's tag; null means not referred.
    """

    funnel_id: str | int = "100"
    shift_hours: int = 7
    lookback_months: int = 6
    lookback: Lookback = Lookback.AS_WRITTEN
    min_subtotal: int | Decimal = 40
    email_rule: Callable[[Column], Column] = normalize_email
    referrer_rule: Callable[[Column], Column] = referrer_by_position


@dataclass(frozen=True)
class DeploymentTarget:
    """Per-environment settings for the product list.

    Attributes:
        products_location: Location of the product list, if not stored with the other sources.
        subscription_products_only: Whether only subscription-type products are eligible.
    """

    products_location: str | None = None
    subscription_products_only: bool = True


DEFAULT_RULES = Rules()
PRODUCTION = DeploymentTarget()
DEVELOPMENT = DeploymentTarget(subscription_products_only=False)
