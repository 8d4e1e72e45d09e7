"""Ranked keyword search: an inverted ``index`` of compressed ``postings``, and an exact top-k ``search`` over it."""
