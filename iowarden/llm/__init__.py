"""Operators that turn a text corpus into training data for language models.

*Documents* are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise,
operators ignore all other columns, regardless of name. No other part of the library imports this
package.
"""
