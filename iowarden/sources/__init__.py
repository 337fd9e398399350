"""Data sources and sinks for tables, recording files and models."""
