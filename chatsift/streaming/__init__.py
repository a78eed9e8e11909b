"""The moderation job on a live stream of topic records."""
