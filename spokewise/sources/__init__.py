"""Readers for the input tables and raw exports, and sinks for reports and stored tables."""
