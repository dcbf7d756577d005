"""Composed jobs: end-to-end runs, warehouse refreshes and the catalogue of reports."""
