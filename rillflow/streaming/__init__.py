"""Starting, running and fanning out Structured Streaming queries."""
