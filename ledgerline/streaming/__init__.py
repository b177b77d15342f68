"""The streaming transaction job and its streaming variants (Structured Streaming)."""
