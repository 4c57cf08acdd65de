"""Operators that turn raw documents into training data for language models.

==================  ==========================================================================
``main_text``       Main content extraction using boosted trees over DOM nodes
``language_id``     Language identification using bit-sliced Bloom filters of letter n-grams
``quality``         Text quality scoring using a conditional random field over lines
``suffix_tree``     Text likelihood scoring using a probabilistic suffix tree
``exact_dedup``     Exact deduplication using deterministic block naming
``near_dedup``      Near-duplicate detection using bottom-k sketches and exact Jaccard
``mixing``          Upsampling and downsampling of sources to target weights
``packing``         Sequence packing using best-fit decreasing to reduce padding
``token_files``     Token ID files compressed with a context-mixing range coder
``search``          Exact top-k inner product search with term-at-a-time scoring
==================  ==========================================================================

Nothing else in the library imports this package.
"""
