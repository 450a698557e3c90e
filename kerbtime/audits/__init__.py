"""Data quality audits for the source tables and the metrics derived from them."""
