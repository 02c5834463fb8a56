"""Product catalogue ingestion, snapshot storage and change history."""
