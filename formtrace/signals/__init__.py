"""Aligning, resampling, filtering and correlating the channels."""
