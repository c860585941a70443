"""Readers for the landed topics and the event/alert tables."""
