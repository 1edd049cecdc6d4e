"""Structured Streaming jobs that update their results as input arrives.

Each job is a class with its own directory for the stream's checkpoint and output. Restarting a job on the same
directory resumes from the checkpoint, without losing or duplicating input.
"""
