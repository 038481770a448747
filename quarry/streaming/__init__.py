"""Structured Streaming jobs and their runners.

- ``runner``: landing files exactly once, complete-mode runs, restarts,
  keyed per-batch output, and minute-by-minute replay of stored records.
- ``flows``: the flow and datagram streams (complete, update, append and
  per-batch forms) plus their live variants.
- ``words``: the checkpointed running word count.
"""
