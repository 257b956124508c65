"""Functions of crosstally."""
