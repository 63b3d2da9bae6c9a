"""Structured Streaming jobs. Each can be stopped at any time and resumed without data loss or duplicates."""
