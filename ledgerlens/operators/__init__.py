"""DataFrame-to-DataFrame operators of the gain reporting; each returns a lazy plan."""
