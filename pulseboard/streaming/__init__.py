"""Structured Streaming jobs: continuous ingest, KPIs, rollups and totals."""
