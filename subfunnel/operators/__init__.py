"""DataFrame -> DataFrame building blocks of the subscription analytics."""
