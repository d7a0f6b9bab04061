"""Corpus operators for training data: find, filter, join, mix, place and tokenise documents."""
