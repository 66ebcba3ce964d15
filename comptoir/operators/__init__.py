"""DataFrame-to-DataFrame building blocks, composable with ``DataFrame.transform``."""
