"""Operators that prepare text corpora for language-model training: duplicate
removal, quality and privacy filters, tokenization and packing. ``jobs`` holds
the jobs that apply them to the tables of a folder."""
