"""Readers for the feed, the city tables and the wide measure files."""
