"""Operations for preparing language-model training text.

Each module holds one operation on a table of documents (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``) or on its companion tables. Nothing outside
this package imports it.
"""
