"""DataFrame-to-DataFrame transformations of the pipeline and its analytics."""
