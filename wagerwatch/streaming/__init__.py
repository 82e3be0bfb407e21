"""Structured Streaming versions of the jobs.

Every query keeps its own checkpoint, so a stopped job restarts from its saved
progress.  Sinks are idempotent per micro-batch id (snapshot versions are named by
batch id; appends skip keys already stored), so a replayed batch changes nothing.
No watermark is used: late events count like any other, and member state never
expires, as the totals require.
"""
