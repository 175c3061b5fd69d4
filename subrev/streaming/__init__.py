"""Structured Streaming jobs over the billing change feed and invoice exports.

Each job reads its source with a declared schema, runs micro-batches until
the source is caught up (``availableNow``), and records its progress in a
checkpoint folder, so a stopped job resumes where it left off.
"""
