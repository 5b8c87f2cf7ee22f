"""DataFrame-to-DataFrame operators of the ingest, chart and recap jobs."""
