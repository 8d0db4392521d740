"""Structured Streaming jobs: continuous ingest of extract files, a live monthly KPI
table, and a per-file arrival monitor. Each keeps its progress and state in a
checkpoint folder and resumes from it after a stop."""
