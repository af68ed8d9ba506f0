"""Text preprocessing for language model training: filtering, deduplication, redaction, tokenization and sharding.

Operators expect documents with a long `doc_id`, a string `text` and, where documented, a string
`lang`. They select those columns first, so extra input columns never collide with internal ones. Nothing
else in the library imports this package.
"""
