"""Test suite for vouchline."""
