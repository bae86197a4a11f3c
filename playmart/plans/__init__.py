"""The star schema and the batch jobs that populate it."""
