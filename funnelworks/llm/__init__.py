"""Prepare text, web pages and embeddings as training data for language models.

Each module provides either one DataFrame-to-DataFrame operator or shared utilities. `jobs` applies
the operators to the tables of a corpus. The rest of the library does not depend on them.
"""
