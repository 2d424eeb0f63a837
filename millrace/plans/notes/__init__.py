"""Keyword and semantic search over sales order notes."""
