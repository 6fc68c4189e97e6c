"""Readers and writers for tables, shards, manifests, stored objects, datasets, models and result documents."""
