"""Text corpus preprocessing for language model training.

Documents are rows with an integer ``doc_id`` and a ``text``. A *word* is a run of characters other than ASCII
whitespace (space, and tab through carriage return). Offsets are zero-based code point indices with exclusive ends.

Every operator reads each text in full, regardless of length; a task's memory usage grows only with its longest text.

Nothing else in the library depends on this package.
"""
