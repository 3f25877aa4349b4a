"""Exact reports on deliveries, samples, cohorts and cohort members.

All reports expect the ID column to be named ``did``. Member reports use an ``IdLookup``, so
non-member events are filtered out during the scan and hot IDs do not cause task skew.
"""
