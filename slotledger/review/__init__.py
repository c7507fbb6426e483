"""Manual review of ambiguous slots: validating, auditing and applying reviewer decisions."""
