"""Storage access for input tables, the staging area, the data lake and the job log."""
