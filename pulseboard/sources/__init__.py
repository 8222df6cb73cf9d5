"""Readers and writers: input tables, the versioned warehouse, the event log."""
