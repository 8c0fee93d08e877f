"""Readers and writers: labeled posts, stop words, feed fetching and parsing."""
