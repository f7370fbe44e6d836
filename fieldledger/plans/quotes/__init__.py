"""Quote follow-ups, conversion rates and billing reconciliation."""
