"""Docketry turns messy exports of court decisions into validated, reproducible reports on Spark."""

__version__ = "0.1.0"
