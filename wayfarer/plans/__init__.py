"""Warehouse tables, dashboard metrics and analyses as DataFrame plans."""
