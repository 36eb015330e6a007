"""Approximate queries over bounded-size sketches, for when exact computation is too expensive."""
