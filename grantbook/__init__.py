"""Consolidate public grants to French municipalities into one ledger and analyse it with Apache Spark."""

__version__ = "0.2.0"
