"""Refer-a-friend rewards on Spark: attribution, eligibility, awards, a ledger and payouts."""
