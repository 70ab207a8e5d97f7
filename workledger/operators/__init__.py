"""Operators: reports, quality checks, data changes and business rules."""
