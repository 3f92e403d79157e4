"""Structured Streaming jobs over the shop's feeds.

Every job reads a feed with the file source and its fixed schema, keeps its
progress and state in its output folder (so a stopped job resumes without
applying anything twice) and writes files, so that each micro-batch counts
exactly once.
"""
