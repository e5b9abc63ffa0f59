"""Analyses, measures, report datasets and loading jobs built on the star."""
