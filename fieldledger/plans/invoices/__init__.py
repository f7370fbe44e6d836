"""Invoice pipelines: field mapping, syncing, placeholder creation and auditing of stored invoices."""
