"""The trip domain: dimensions, silver, fact, quality gates, marts and audits."""
