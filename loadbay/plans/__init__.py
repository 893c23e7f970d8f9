"""Job config parsing and execution, for single jobs and batches."""
