"""Data sources and sinks: input tables, versioned directories and stored models."""
