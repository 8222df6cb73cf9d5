"""DataFrame-to-DataFrame operators: ingest, reports, rollups and audits."""
