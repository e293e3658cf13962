"""Text corpus preprocessing for language-model training.

Operators read the columns ``doc_id`` and ``text``, and some also read ``lang`` and ``source``. The
following rules apply to all operators, in addition to those in their own docstrings:

* Null text is treated as empty, invalid UTF-8 becomes U+FFFD, and texts are never truncated.
* Empty input produces an empty result with the usual schema.
* Other input columns never affect a result. Operators that add columns overwrite input columns of
  the same name, and operators that filter rows preserve the input schema.
"""
