"""Batch jobs that build and maintain tables. Jobs are safe to rerun unless noted otherwise."""
