"""Models trained on the request log."""
