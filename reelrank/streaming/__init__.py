"""Structured Streaming jobs: the log filter, recent-ratings state, real-time lists and upserts.

Every job checkpoints its progress, and every sink is either the atomic file
sink or a per-batch versioned folder that a replayed batch overwrites with the
same content, so a stop and restart neither loses nor repeats a batch.
"""
