"""Readers and writers for input tables, CSV directories, warehouse tables and exports."""
