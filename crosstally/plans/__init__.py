"""Plans of crosstally."""
