"""Readers for the landed feeds and writers for pipeline tables."""

from ledgerlake.sources.tables import read_csv_feed, read_documents, read_feed

__all__ = ["read_csv_feed", "read_documents", "read_feed"]
