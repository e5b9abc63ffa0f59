"""Relational building blocks on DataFrames: versions, calendar, quartiles, audits."""
