"""Data sources and sinks: extracts, CSV exports, published layers and temporary storage."""
