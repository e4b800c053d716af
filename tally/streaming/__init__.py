"""Streaming versions of the jobs: results kept current as files land."""
