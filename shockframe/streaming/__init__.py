"""Structured Streaming jobs that incrementally update result tables.

Corrections can arrive months late and must still be applied, so no job sets a watermark. State that
would therefore grow unbounded is stored in the result tables rather than in executor memory. Each
micro-batch reads only the affected partitions and appends only the changed rows.
"""
