"""Structured Streaming jobs: change-driven snapshots, event deduplication,
windowed event counts, burst detection and a continuously maintained
current manifest.  Every query keeps its progress and state in a
checkpoint folder and writes its sink idempotently per micro-batch, so a
restart neither loses nor repeats work."""
