"""Iterative algorithms on the word and actor graphs.

Edges are ``(src, dst)`` rows. Each iteration is a join and an aggregation, and a node's neighbours are never
collected into a list. State is checkpointed every few iterations so that recovery from executor loss is cheap.
"""
