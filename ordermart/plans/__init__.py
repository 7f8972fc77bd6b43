"""Warehouse jobs: the daily pipeline and its three steps, updates and reports."""
