"""Readers for landed exports and raw CSV text."""
