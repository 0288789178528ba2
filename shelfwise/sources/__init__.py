"""Readers for the landed stock tables and the delivered CSV lines."""
