"""Readers for the stored tables and the live message topic."""
