"""Jobs that process the feeds as they arrive, with Structured Streaming."""
