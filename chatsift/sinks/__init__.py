"""Outputs of the moderation job: the action topic, the search index, the console."""
