"""Preparation of text corpora for model training: quality rules, filters,
deduplication, decontamination, source mixing and sharding.

Each module holds one operator with a general DataFrame interface;
:mod:`lendwatch.llm.queries` applies them to whole tables with production
parameters.  Nothing outside this package imports it.
"""
