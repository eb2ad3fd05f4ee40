"""Whole jobs: each function reads the landed tables under a folder and returns a DataFrame."""
