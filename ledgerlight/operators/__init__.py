"""DataFrame-to-DataFrame operators of the four pipelines and their reports."""
