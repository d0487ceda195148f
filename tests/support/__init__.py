"""Shared test utilities: DataFrame builders, comparison helpers and pure-Python reference implementations."""
