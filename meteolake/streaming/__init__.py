"""Structured Streaming jobs: incremental refining, running aggregates and deduplication.

Every job reads a file-stream source, keeps its progress (and any state) in
a checkpoint folder, writes through an exactly-once sink, and runs with
``trigger(availableNow=True)``: it processes what has arrived and stops, so a
scheduler can start it again later and it resumes where it left off.
"""
