"""Repairs and incremental refreshes of the fact table and its summaries."""
