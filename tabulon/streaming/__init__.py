"""Structured Streaming versions of the jobs.

* ``runtime``  state location, landed-line streams, de-duplication and
               idempotent per-batch writes
* ``jobs``     ingestion with quarantine, scoring with fixed models, and
               running aggregates
"""
