"""Structured Streaming versions of the incremental jobs.

Each function takes a streaming DataFrame of arriving rows, a folder for the
stored result and a checkpoint folder, runs the query until the available
input is processed (``availableNow``), and returns the stored result.  The
checkpoint records progress, so a restarted query continues where the last
one stopped: nothing is lost and nothing is counted twice.  No watermark is
set, so late rows count like any other.
"""
