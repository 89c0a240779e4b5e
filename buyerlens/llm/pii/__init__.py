"""PII detection and redaction using only built-in Spark column functions.

``candidates``  regex-based candidate generation and feature extraction
``boosting``    gradient-boosted candidate scoring, with thresholds calibrated on held-out data
``examples``    synthetic training data for use when no labelled data is available
``redaction``   DataFrame transforms that detect and redact PII spans
``spans``       utilities for locating and replacing spans in texts of any length
"""
