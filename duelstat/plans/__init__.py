"""The game model (operators wired together) and one job per query."""
