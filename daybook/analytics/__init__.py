"""Exact and approximate analyses of traffic, marketing and the subscriber base."""
