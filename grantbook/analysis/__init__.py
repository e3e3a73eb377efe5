"""Ledger analytics: funding history, funding equity and scheme comparisons."""
