"""Structured Streaming jobs that incrementally update lake tables as new files arrive.

Each job processes the available data and returns, or keeps running if ``every`` sets a trigger interval.
"""
