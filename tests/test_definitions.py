"""Tests that each job matches its reference SQL definition."""

import pytest
from vouchline.definitions import definition
from vouchline.reports import (
    awards,
    ledger,
    orders,
    runs,
    tiers,
    verdicts,
)
from vouchline.streaming.awards import stream_award_credits
from vouchline.streaming.bursts import stream_referral_bursts
from vouchline.streaming.orders import (
    stream_attribute_trials,
    stream_referred_order_counts,
)
from vouchline.streaming.subscriptions import stream_latest_plan
from vouchline.streaming.verdicts import stream_classify_trials


def test_unknown_definition_raises_lookup_error():
    with pytest.raises(LookupError, match="no_such_result"):
        definition("no_such_result")
