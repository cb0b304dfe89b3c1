"""Structured Streaming versions of the loads. Each can stop at any point and resume from its checkpoint."""
