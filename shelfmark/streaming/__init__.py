"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job takes a streaming DataFrame and an output directory, processes all available input,
and returns its output table. When rerun with the same directory, it resumes from its checkpoint.
"""
