"""Micro-batch jobs that keep segment results current as data arrives."""
