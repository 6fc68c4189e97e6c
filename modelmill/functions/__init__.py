"""Row-wise column functions that never trigger a shuffle."""
