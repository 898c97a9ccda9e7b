"""Structured Streaming versions of the trip-driven reports.

Trip files arrive in a folder; each job reads them as a stream, removes verbatim
repeats with streaming deduplication (no lateness limit, so repeats that arrive far
apart still count once), keeps its aggregate in the state store, and writes every
micro-batch's changed rows to an update log keyed by batch id.  The daily distance job
logs each person's new miles and sums them per person.  Replaying a batch after
a restart rewrites the same log entry, so a restart neither loses nor double counts
rows.  The current result is the latest log row per key.
"""
