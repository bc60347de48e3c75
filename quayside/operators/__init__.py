"""DataFrame-to-DataFrame operators and table writers."""
