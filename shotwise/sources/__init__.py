"""Readers for plant tables, the change feed and manually maintained CSV files."""
