"""Incremental jobs that keep the NAV, metrics and standings tables current."""
