"""Operators that prepare a text corpus for training language models.

They take *documents*: rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- each row is one document and produces one result, even if its id is null or the row is a duplicate;
- null text is treated as empty, and text is never truncated before it is evaluated;
- other columns pass through, except that an output column replaces an input column of the same name;
- empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
