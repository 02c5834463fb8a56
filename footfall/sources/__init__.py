"""Data sources and sinks: raw inputs, warehouse tables and scratch space."""
