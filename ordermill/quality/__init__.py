"""Data quality reports on rejections, reconciliation failures and issues that validation misses."""
