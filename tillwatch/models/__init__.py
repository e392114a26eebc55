"""The staging models and the three marts."""
