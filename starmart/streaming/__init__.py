"""Structured Streaming jobs: files land in a folder and each job keeps its results current.

Every job reads its landing folder with Spark's file stream source, so progress
(which files belong to which micro-batch) lives in the job's checkpoint
folder.  Work that Spark's streaming operators can express (the monthly
revenue) keeps its running state in the state store; work that needs whole
files or batch-wide joins runs per micro-batch and writes that batch's output
under its batch number, replacing any earlier attempt, so a batch replayed
after a failure yields the same rows once.
"""
