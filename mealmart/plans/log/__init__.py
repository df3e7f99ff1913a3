"""Batch jobs over the record log: publishing, replay, reprocessing and sizing."""
