"""Text and embedding preprocessing for language-model training.

Text operators read the columns ``doc_id`` (an integer), ``text`` and, where relevant, ``source``. Vector operators
read ``vec_id`` and ``embedding``. Other columns may have any name: reports ignore them, and operators that return
documents pass them through unchanged. ``queries`` applies each operator to a directory of tables.
"""
