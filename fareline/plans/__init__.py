"""Whole jobs over a trip data folder."""
