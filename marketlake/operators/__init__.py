"""DataFrame-to-DataFrame operators for batch tables and streams."""
