"""Readers and writers: tables, CSV exports, record logs and relational warehouses."""
