"""Cluster runtime utilities: session setup, reliable checkpoints and skew-resistant joins."""
