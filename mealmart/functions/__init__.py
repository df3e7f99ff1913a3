"""Column expressions: payload and CSV parsing, numbers, timestamps and contact details."""
