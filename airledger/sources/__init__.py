"""Readers: warehouse tables, landing CSV files, object listings, estimate responses."""
