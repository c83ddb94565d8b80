"""Corpus preparation for training language models: filters, deduplication,
tokenisation, packing and vector search over ``documents`` and ``embeddings``.

Each module holds one operator with a general DataFrame interface and, at its
end, the job that applies it to a folder of tables.
"""
