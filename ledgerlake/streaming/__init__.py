"""Incremental and streaming jobs: landed files are processed once, in arrival order,
with durable progress so that a stopped run resumes without lost or repeated rows.

``ingest`` and ``assemble`` turn landed files into bronze records (holding XML
records cut across fragments in the state store until they complete); ``stateful`` turns those records into silver
transactions and running revenue on Spark's state store; ``customers`` merges
customer files one at a time and keeps a change history.
"""
