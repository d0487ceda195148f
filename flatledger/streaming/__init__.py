"""Structured Streaming jobs.

Each job incrementally processes the files that have arrived since its last run, updates its tables under `output`
and returns the current result. Calling it again with the same `output` resumes from where it stopped. See `runner`
for how input files are located.
"""
