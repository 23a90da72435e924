"""Corpus preparation for language-model training. The rest of Feeline does not depend on it."""
