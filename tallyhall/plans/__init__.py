"""Whole jobs: each takes a session and the folder of landed input tables."""
