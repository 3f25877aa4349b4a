"""Population estimates from ID samples and sketches.

All estimators expect the ID column to be named ``did``.
"""
