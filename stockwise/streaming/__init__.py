"""Structured Streaming jobs: continuous stock monitoring and loads.

Every job reads a file stream with a declared schema, keeps its progress
in a checkpoint folder, and writes each micro-batch's output to a folder
named after the batch id, replacing an earlier attempt of the same batch.
A restart from the checkpoint therefore neither loses nor repeats rows.
"""
