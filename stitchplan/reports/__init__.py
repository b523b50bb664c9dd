"""Allocation summary reports for planners and managers."""
