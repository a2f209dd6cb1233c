"""Readers and writers of the landed log listing, log lines and target tables."""
