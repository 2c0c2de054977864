"""Data sources and sinks: input tables, the remote service, and stored results."""
