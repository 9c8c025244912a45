"""DataFrame transformations for the daily job, and helpers for handling data skew."""
