"""Text corpus preprocessing for language model training. See this package's ``README.md``.

``tokens``          byte-level BPE, token counts and sequence packing
``language_model``  an n-gram model that scores documents
``filters``         quality and toxicity filters
``similarity``      near-duplicate detection and fingerprinting
``chat``            conversation formatting with loss spans
``sharding``        deterministic shuffling and sharding
``queries``         predefined queries over a directory of Parquet tables

Nothing else in liftworks depends on this package.
"""
