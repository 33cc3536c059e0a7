"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator with its own general interface and one
function of ``(spark, path)`` that applies it to a whole table:

``licenses``         license phrases and notices, by diagonal voting
``token_files``      token ids in dictionary-compressed files
``packing``          mixture-controlled packing into fixed-length sequences
``resharding``       moving to new shards with the fewest bytes moved
``personal_data``    personal data, also when disguised
``main_text``        the article text of web pages
``decontamination``  benchmark passages in documents
``languages``        languages of documents and of spans inside them
``nearest``          exact top-k inner-product search
``near_duplicates``  groups of near-duplicate documents
``hard_negatives``   vectors that a retrieval model confuses with an anchor's own
``source_divergence``  how the word use of sources differs
``piece_ids``        ids of a merge-based piece model, and texts from them
"""
