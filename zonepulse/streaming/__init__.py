"""Structured Streaming jobs.

Each job is a class that takes an output directory. ``start`` launches it and returns the query: with a
``trigger`` interval it runs until stopped, and without one it processes all available data and terminates. The
other methods read its results. A job restarted on the same directory resumes from its checkpoint,
and batch replays are idempotent.
"""
