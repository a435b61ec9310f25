"""Data sources and sinks: tables, feeds, rule files and the shared working directory."""
