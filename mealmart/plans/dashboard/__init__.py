"""Tables for the order dashboard."""
