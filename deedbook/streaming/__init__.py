"""Structured Streaming jobs that keep a warehouse up to date as files arrive."""
