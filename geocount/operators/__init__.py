"""DataFrame-to-DataFrame operators over check-in tables."""
