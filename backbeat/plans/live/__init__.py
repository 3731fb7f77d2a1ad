"""Structured Streaming jobs.

Each job checkpoints to ``work_dir`` and resumes from there after a stop or crash without losing or
duplicating rows. ``StreamOptions`` controls whether it stops after the backlog or runs continuously.
"""
