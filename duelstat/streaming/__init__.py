"""Structured Streaming jobs that keep the derived game tables up to date."""
