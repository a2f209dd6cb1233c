"""DataFrame-to-DataFrame operators: ingest, cleaning, zones, targets and reports."""
