"""What every job runs on: the session, file paths, shared scratch space and concurrent jobs."""
