"""Composed jobs: the scored message table and the replay of a stored archive."""
