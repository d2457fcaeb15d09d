"""duelstat: batch and streaming analytics for two-player game telemetry on Apache Spark.

The package turns a raw, dirty event log (registrations, session pings, match starts and
finishes, each reported by both players) into clean events, play sessions, reconstructed
matches, player profiles, daily map statistics and reports.  Every step is a DataFrame
transformation, so Catalyst plans it and the work is spread over the cluster.

Layout:
  sources/    readers for the event log, raw JSON line deliveries and the map catalog,
              and the table store that writes results atomically
  functions/  column expressions (JSON payload fields, UTC dates) and distributed scans
  operators/  cleaning, sessions, match reconstruction, statistics, reports, sketches,
              graph and rating operators
  plans/      the game model that wires operators together, and one job per query
  streaming/  Structured Streaming jobs that keep the derived tables up to date
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
