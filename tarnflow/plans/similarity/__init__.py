"""User similarity: nearest-neighbor lists and the analyses built on them."""
