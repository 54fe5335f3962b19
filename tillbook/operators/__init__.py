"""DataFrame-to-DataFrame transformations used to compose jobs."""
