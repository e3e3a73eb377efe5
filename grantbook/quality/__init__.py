"""Data quality audits: dropped and recoded rows, anomalous entries and suspect locations."""
