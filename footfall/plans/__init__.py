"""Batch jobs that load and update the warehouse. Each is safe to rerun after an interruption."""
