"""Structured Streaming jobs that process feed files as they arrive.

Each job is a function `(spark, source, out, pace)` that processes all available data, stops, and returns its
table. Calling it again with the same `out` resumes from the checkpoint; `Pace(every=...)` keeps it
running. No job uses a watermark, because all of them accept arbitrarily late data.
"""
