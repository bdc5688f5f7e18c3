"""Table readers with declared schemas, file sinks and the chat-log store."""
