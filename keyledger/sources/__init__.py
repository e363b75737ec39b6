"""Readers for log-shaped topic tables and landing-file lines."""
