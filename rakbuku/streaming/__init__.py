"""Structured Streaming jobs: once-only line deltas, daily store sales,
member purchase state, keyed upserts of arriving lines and continuous
gender scoring of new member accounts."""
