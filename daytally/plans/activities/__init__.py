"""Analyses of the individual activities that make up the three classes in the wide diaries."""
