"""No-show analytics for outpatient clinics on PySpark.

Derives a canonical no-show rate from raw scheduling and billing feeds, reconciles it with the
operations dashboard, and runs the review workflow for slots that remain ambiguous.
"""

__version__ = "0.2.0"
