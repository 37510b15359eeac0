"""Operators that turn crawled pages and raw documents into a training corpus.

Operators read their input columns by name (``doc_id``, ``text``, ``lang``, ``source``, ``page_id``,
``url``, ``html``) and ignore the rest, so extra columns can have any name. Operators that pass the
input through return the full row in a single struct column, ``document``.

Texts are never truncated. Each task holds one size-bounded chunk of texts in memory at a time, or a
single text if it exceeds the chunk size on its own.
"""
