"""Streaming of crosstally."""
