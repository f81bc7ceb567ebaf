"""Runnable jobs: each reads the raw extracts, builds, stores and returns a result."""
