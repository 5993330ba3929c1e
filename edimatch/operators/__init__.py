"""DataFrame-to-DataFrame building blocks: checks, transforms and joins."""
