"""Sentiment scoring of raw news with a caller-supplied classifier."""
