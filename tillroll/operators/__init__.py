"""Relational operators, models and reports, each a function of DataFrames."""
