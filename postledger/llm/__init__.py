"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``, and for some operators a ``source``.
Pages are rows with an integer ``page_id``, a ``url`` and their ``html``. The rest of the library
does not depend on this package.
"""

from postledger.functions.shipping import register_modules_by_value

register_modules_by_value(__name__)
