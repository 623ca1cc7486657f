"""Table schemas, readers and writers of the shop jobs."""
