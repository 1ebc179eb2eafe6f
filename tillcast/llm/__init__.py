"""Prepare text and embeddings as training data for language models.

Filters: ``language``, ``quality``, ``url_filter`` and ``secret_scan``. Near-duplicate detection and similarity search:
``simhash``, ``embedding_dedup`` and ``top_k``. Model input: ``sentence_pieces``, ``chat`` and ``packing``. ``queries``
applies them to the tables in a data directory. Nothing else in the library depends on this package.
"""
