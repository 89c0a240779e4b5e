"""Prepare web pages and documents as training data for language models.

``html_text``        visible text extraction from web pages, with browser-like layout
``url_filter``       allowlist and blocklist rules for hosts and paths
``quality``          quality filters for short and repetitive texts
``language_model``   text likelihood scoring with a hidden Markov model of the corpus
``near_dedup``       clustering of exact and near-duplicate documents
``substring_dedup``  removal of passages that also appear in an earlier document
``decontamination``  benchmark contamination detection using ``phrase_index``
``pii``              PII detection and redaction
``tokens``           byte-pair encoding and decoding
``token_files``      flat token files and their per-document lengths
``queries``          jobs that run each of these steps on an input directory

Documents have an integer ``doc_id`` and a ``text``. Null text is treated as empty, texts are never
truncated, and empty input produces an empty result. Operators that add columns overwrite existing
columns of the same name and leave all others unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
