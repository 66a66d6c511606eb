"""Warehouse tables, their loaders and the daily job."""
