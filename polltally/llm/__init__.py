"""Operators for preparing language-model training text.

Each module holds one operator on DataFrames of texts, vectors or pages:

* ``segment_sampling`` -- subword segmentations sampled without replacement
* ``substring_dedup``  -- removal of byte strings repeated across documents
* ``line_dedup``       -- removal of later copies of repeated line runs
* ``web_archive``      -- WARC archives and their ordered capture index
* ``near_duplicates``  -- groups of documents with similar word shingles
* ``contamination``    -- benchmark passages inside training documents
* ``suffix_model``     -- variable-length context language model scores
* ``toxicity``         -- factorization-machine toxicity scores
* ``vector_search``    -- exact highest inner products
* ``secret_scan``      -- credentials and random-looking strings
* ``quality``          -- plain rules and perplexity bands for each language
* ``infilling``        -- texts with their middle moved to the end
* ``prefix_trie``      -- shared beginnings of conversations

``jobs`` applies each of them to the tables of a data folder. The rest of the
library does not depend on this subpackage.
"""
