"""Readers that turn landed tables or raw files into typed feeds."""
