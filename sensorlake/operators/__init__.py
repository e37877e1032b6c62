"""DataFrame -> DataFrame operators of the pipeline, composed from built-in Spark operations."""
