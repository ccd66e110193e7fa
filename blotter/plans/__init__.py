"""Analyses implemented as DataFrame transformations. They do not read sources or publish outputs."""
