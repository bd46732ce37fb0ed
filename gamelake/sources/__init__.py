"""Readers for the game back end's raw data and for the event topic."""
