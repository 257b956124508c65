"""Operators of crosstally."""
