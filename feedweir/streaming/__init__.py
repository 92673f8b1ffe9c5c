"""Structured Streaming jobs that process incoming lines.

Each job checkpoints to ``<output>/progress`` and resumes from there. Spark may replay a batch after a
restart, so rows are written through a journal and logs overwrite those of the previous attempt.
No job uses a watermark, so late data is never dropped.
"""
