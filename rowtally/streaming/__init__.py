"""Streaming comparisons that update incrementally as rows or corrections arrive."""
