"""Models trained on the journal."""
