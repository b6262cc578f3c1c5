"""Composite jobs: netting pipelines, landing, settlement and reports over the delivered tables."""
