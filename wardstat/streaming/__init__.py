"""Streaming forms of the chat jobs, sharing the batch transforms."""
