"""Streaming forms of the jobs: bounded increments, checkpoints, restarts.

Every job here reads a topic as a stream (files landed by a copier, or a
Kafka topic given by format and options), keeps its progress in a
checkpoint folder the caller names, and writes each increment so that
replaying it after a failure changes nothing.
"""
