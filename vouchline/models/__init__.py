"""Deterministic statistical models of trials and referrers."""
