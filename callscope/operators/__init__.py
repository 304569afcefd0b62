"""DataFrame-to-DataFrame operators over call tables."""
