"""DataFrame -> DataFrame operators of the moderation job, shared by replay and streaming."""
