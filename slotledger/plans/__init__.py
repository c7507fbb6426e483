"""Multi-step jobs that keep stored tables current: the daily run, merges, loads and backfills."""
