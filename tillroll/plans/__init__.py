"""Whole jobs and report queries over a landing folder of raw extracts."""
