"""Data sources and sinks: topics, tables, file locations and temporary storage."""
