"""End-to-end jobs: import, train, evaluate, gate and export."""
