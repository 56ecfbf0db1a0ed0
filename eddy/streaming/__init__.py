"""Structured Streaming jobs: windowed totals, late-data revisions,
changelogs and archives, plus the helper that runs them to completion."""
