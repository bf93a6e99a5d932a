"""Structured Streaming versions of the jobs, reading from file sources.

Each call processes the files that have arrived since the previous call and then stops, so it can be
scheduled at any frequency. The checkpoint in the job's output folder tracks progress instead of a
watermark. Late rows are never dropped.
"""
