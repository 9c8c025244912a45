"""Jobs that run operators against a workspace: loads, the daily run and backfills."""
