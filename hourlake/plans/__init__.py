"""Batch jobs that write data: the hourly export and maintenance of the lake, stage and job log."""
