"""Structured Streaming jobs that keep the store current as pushes and files arrive."""
