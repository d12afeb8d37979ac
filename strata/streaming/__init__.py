"""Structured Streaming jobs. Each drains the input available now, then stops; a checkpoint per query makes
reruns resume where the last run stopped, without loss or duplicates."""
