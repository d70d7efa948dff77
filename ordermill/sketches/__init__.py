"""Approximate queries using bounded-size sketches that can be merged without shuffling rows."""
