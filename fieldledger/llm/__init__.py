"""Operators that preprocess a text corpus for language model training.

Each module defines DataFrame operators, followed by the jobs that apply them to the tables in an input directory.
Documents have an integer `doc_id` column and a `text` column.
"""
