"""Readers and writers: image tables, label manifests, feature vectors, score logs."""
