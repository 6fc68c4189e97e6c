"""Streaming versions of the batch jobs. None of them drops late data, and all recover after a restart."""
