"""Data sources and sinks: input extracts, lake storage, the catalog and persisted state."""
