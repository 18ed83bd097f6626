"""Structured Streaming jobs over the event sources.

Every job reads a source as a file stream, declares an event-time watermark
wide enough that rows arriving up to three days late are never dropped, keeps
its state in a checkpoint, and maintains its result table from each
micro-batch's changed rows.  A job can stop at any point and restart from its
checkpoint without losing or double-counting rows.
"""
