"""Structured Streaming jobs that keep results current while rows arrive.

All jobs share one shape: a file stream source, built-in stateful operators (streaming
de-duplication and aggregation, kept in the state store under the checkpoint), and a
``foreachBatch`` sink that writes each micro-batch's output into a folder named by its batch id.
A replayed batch overwrites its own folder, so restarts from the checkpoint never double count, and
readers take the newest version of every key.
"""
