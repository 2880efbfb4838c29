"""Parquet warehouse tables and the shared working directory for intermediate results."""
