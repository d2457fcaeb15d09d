"""Readers for the event log, raw line deliveries and the map catalog, plus the table store."""
