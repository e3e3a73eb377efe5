"""Clean the three funding feeds into the ledger, and the three context feeds into tables.

Each funding feed first goes through an ``assess_*`` step, which maps every raw row to the ledger schema and
adds a ``drop_reason`` that is null for valid rows. The ledger and the load audits are both derived from
that result, so they stay consistent. The transformations are row-wise and also work on streaming DataFrames.
"""
