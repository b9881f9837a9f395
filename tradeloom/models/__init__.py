"""Models fitted to the trades, the documents and the run log."""
