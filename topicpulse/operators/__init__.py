"""DataFrame -> DataFrame operators of the sentiment pipeline and its analytics."""
