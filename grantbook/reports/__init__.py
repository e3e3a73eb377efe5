"""Reporting layer: analyst views, commune and beneficiary sheets, and search."""
