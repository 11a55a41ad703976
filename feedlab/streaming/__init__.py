"""Structured Streaming jobs over broker records of support chats."""
