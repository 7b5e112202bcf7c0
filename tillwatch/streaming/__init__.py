"""Stateful streaming operators and helpers for running streaming queries."""
