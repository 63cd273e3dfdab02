"""Scheduled jobs for loading inbound records and refreshing the result tables."""
