"""DataFrame -> DataFrame operators for words, wiki revisions and flows."""
