"""Structured Streaming jobs: incremental ingest of landed replies, a live
ingest summary per request and a live price index.

Every job reads a landing folder with the file source, keeps its progress in
a checkpoint folder and writes each micro-batch to a folder named by its
batch id with overwrite semantics, so a batch replayed after a failure
replaces its own output instead of adding to it. Running a job again with
the same checkpoint resumes where it stopped.
"""
