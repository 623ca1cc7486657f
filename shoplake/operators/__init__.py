"""DataFrame -> DataFrame building blocks of the shop jobs."""
