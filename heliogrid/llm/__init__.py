"""Operators that prepare text, page and vector tables for model training.

Each module holds one operator that takes and returns DataFrames:

- ``simhash``      groups of near-identical texts by fingerprint distance
- ``suffixes``     removal of long passages that an earlier text already has
- ``secrets``      credentials in texts, also inside encoded layers
- ``toxicity``     a string-kernel classifier for insults
- ``bpe``          byte-level BPE encoding and decoding
- ``packing``      token sequences of power-of-two length
- ``sharding``     stable placement of keys on shards
- ``url_filter``   allow and block rules for page addresses
- ``metric_search``  exact highest inner products
- ``metric_join``  exact links between similar vectors
- ``vector_codes``  vectors as short codes with trained codebooks
- ``positional_index``  exact phrase and proximity search in texts
- ``word_runs``    removal of periodically repeated words

``jobs`` applies them to a folder of tables. Functions that run on executors
are shipped by value, so the package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
