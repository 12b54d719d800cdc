"""Batch jobs that modify stored tables. Tables stay consistent if a job is interrupted."""
