"""Shared test utilities: synthetic data, fault injection and result comparison."""
