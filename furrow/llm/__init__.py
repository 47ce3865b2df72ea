"""Text preparation for language-model training: filtering, deduplication, mixing and output.

Nothing else in the library imports this package. Its operators take a DataFrame with ``doc_id``
and ``text``; any other column is ignored or passed through, regardless of its name. Columns added
by an operator overwrite input columns of the same name.
"""
