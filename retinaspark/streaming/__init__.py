"""Structured Streaming jobs over arriving score logs, manifest lines and image files.

Sources are folders of Parquet files read with ``readStream``; every job
keeps its checkpoint in the shared folder, so a stopped job resumes where it
left off without repeats or gaps.
"""
