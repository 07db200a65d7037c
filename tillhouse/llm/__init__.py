"""Text corpus preparation for language-model training: filtering, deduplication, mixing and token files.

The rest of the library does not depend on this package.
"""
