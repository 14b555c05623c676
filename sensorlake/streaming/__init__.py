"""Continuous forms of the batch jobs, on Structured Streaming.

Each stream lands its micro-batches in tables below an output folder keyed
by batch id, so a batch replayed after a restart overwrites its own files
instead of adding duplicates, and the checkpoint folder records progress.
The final tables equal the batch jobs' results over the same input.
"""
