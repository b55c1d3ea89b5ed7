"""Operators for preparing text corpora: deduplication, filtering, scanning and mixing.

``jobs`` holds one function per job over a folder of tables; every other
module holds one operator that works on any DataFrame.
"""
