"""Jobs that prepare text corpora for training language models.

Each module holds one operator on a table of documents: quality rules,
near-duplicate detection, benchmark decontamination, source mixing, token
files, line deduplication, license and secret scans, toxicity and
language-model scoring. ``queries`` applies each of them to a folder of
tables. Nothing else in the library imports this subpackage.
"""
