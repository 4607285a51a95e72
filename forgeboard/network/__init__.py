"""Analyses of the bipartite graph that links commit authors to repositories."""
