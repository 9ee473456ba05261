"""Incremental jobs over snapshot and fact deliveries."""
