"""Sources of crosstally."""
