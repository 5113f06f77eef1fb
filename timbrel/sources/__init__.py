"""Readers and writers for corpora, feature files, exports and stored tables."""
