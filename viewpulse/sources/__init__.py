"""Readers of the landed feed, the campaign dimension and synthetic views."""
