"""Composed jobs: the import pipeline and whole report pages computed in one job."""
