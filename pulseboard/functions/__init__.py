"""Column expressions shared by reports, rollups and ingest."""
