"""Operators that turn a web-scale corpus into training data for language models.

Each operator takes and returns DataFrames. Documents must have ``doc_id`` and ``text`` columns.
``jobs`` applies the operators to a directory of tables. Nothing else in the library imports this
package.
"""
