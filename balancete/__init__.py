"""Spark jobs for the quarterly accounts of Brazilian health insurers."""

__version__ = "0.1.0"
