"""Structured Streaming jobs: ingest match files as they land, score them on arrival and
keep per-player risk summaries current. State lives in checkpoints and in the output
tables themselves, so a stopped job resumes without loss or duplicates."""
