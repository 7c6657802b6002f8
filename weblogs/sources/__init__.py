"""Readers for delivered export data and for the tables the jobs write."""
