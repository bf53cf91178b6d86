"""Structured Streaming versions of landing, silver, quarantine and the
running marts.  They reuse the batch rules of :mod:`fareline.plans` on
micro-batches; progress lives in each query's checkpoint folder, so a stopped
job restarts exactly where it left off."""
