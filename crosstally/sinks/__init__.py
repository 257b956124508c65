"""Sinks of crosstally."""
