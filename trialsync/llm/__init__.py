"""Operators that prepare a text corpus for training a language model.

This subpackage uses the library's general helpers, but nothing else in the library imports it.
"""
