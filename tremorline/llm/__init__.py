"""Text corpus preprocessing for language model training: filtering, deduplication, mixing and tokenization.

Each operator reads only its named input columns, so extra columns never collide with its own. A *word* is a
run of characters other than ASCII whitespace (space and the control characters from tab to carriage return).
"""
