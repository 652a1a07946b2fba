"""Preparation of text corpora for language-model training.

Operators take a DataFrame and column names and return a DataFrame;
:mod:`fundcast.llm.jobs` applies them to whole tables of a data folder.
"""
