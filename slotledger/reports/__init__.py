"""No-show rate reports for clinics, outreach and the revenue team."""
