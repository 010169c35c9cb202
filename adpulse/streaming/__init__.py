"""Structured Streaming jobs: enrichment, per-ad reporting, the validity
rules with exact streaming state, landing with quarantine, and helpers to
run a job to completion over a finite input."""
