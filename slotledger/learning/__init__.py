"""Models trained on scheduling data. Their output is advisory and never changes a status."""
