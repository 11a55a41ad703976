"""Preparing text for language-model training: near-duplicates, benchmark leaks, toxic passages,
licence notices, page extraction, tokens and corpus scores, as Spark jobs."""
