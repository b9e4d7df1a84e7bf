"""Array routines that run inside tasks, on batches of a bounded size."""
