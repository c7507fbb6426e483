"""Reschedule links between slots: integrity checks, repair candidates and chain traversal."""
