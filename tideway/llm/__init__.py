"""Text corpus preparation for language model training: filtering, deduplication, tokenisation and archiving.

Operators are functions that take DataFrames. Document operators read the ``doc_id`` and ``text`` columns.
``queries`` applies each operator to a directory of tables. Nothing else in the library imports this
package.
"""
