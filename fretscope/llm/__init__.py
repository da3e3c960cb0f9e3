"""Text preparation for language-model training: filter, deduplicate, decontaminate, redact, format and pack.

Document operators read the `doc_id` and `text` columns. Nothing else in the library depends on this package.
"""
