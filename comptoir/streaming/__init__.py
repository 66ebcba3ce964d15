"""Incremental jobs on Structured Streaming: files arriving in a folder are processed once each.

Progress (which files were read, which batches were committed) lives in a checkpoint folder,
so a stopped job restarted on the same checkpoint resumes where it left off.
"""
