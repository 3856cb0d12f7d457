"""Readers for the event feed, its CSV exports and the side tables."""
