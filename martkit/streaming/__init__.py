"""Structured Streaming jobs that keep the sales warehouse current as batch
files of staged sales lines arrive."""
