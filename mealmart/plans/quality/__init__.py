"""Data quality checks for keys, column widths and business rules that the tables do not enforce."""
