"""Structured Streaming jobs over edge logs and line feeds."""
