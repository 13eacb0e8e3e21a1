"""Streaming jobs that incrementally update tables from late, duplicate or revised data.

Corrections can arrive years late, so no watermark is safe and state is stored in warehouse tables.
Batch processing is idempotent, which, together with the stream's checkpoint, makes it safe to
restart after any interruption.
"""
