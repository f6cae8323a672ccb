"""Data quality checks on the source tables, and the impact of their issues on the reports."""
